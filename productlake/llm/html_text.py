"""Extract all visible text from web pages, preserving the layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from productlake.functions.batched import apply_to_batches
from productlake.llm.expressions import text_or_empty
from productlake.llm.html_layout import PaddingLimits, render_tree
from productlake.llm.html_tree import parse


def render(html: str, padding: PaddingLimits = PaddingLimits()) -> str:
    """Return the visible text of a single page; see ``visible_text``."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    return render_tree(parse(html), padding).replace("\xa0", " ").replace("\xad", "")


def visible_text(
    html: Column | str, padding: PaddingLimits = PaddingLimits()
) -> Column:
    """Return a column with the text a browser would display, including menus and footers.

    Block elements start a new line; paragraphs, headings, lists and tables are surrounded by blank lines. List items
    get bullets or numbers and are indented by depth, table cells are aligned, and preformatted text keeps its
    whitespace. Scripts, the title, fallback content, and elements hidden by an attribute, inline style or stylesheet
    rule (see ``html_styles``) are omitted; the content of ``details`` is kept. Malformed markup is parsed as in a
    browser, at any nesting depth, and tables of any size keep their rows and columns. Null input returns ''.
    """
    return apply_to_batches(
        lambda pages: (render(page, padding) for page in pages),
        text_or_empty(html),
        StringType(),
    )


def extract_text(
    pages_df: DataFrame, padding: PaddingLimits = PaddingLimits()
) -> DataFrame:
    """Replace the ``html`` column with its visible ``text``, overwriting any existing ``text`` column.

    All rows are kept, including duplicates. Pages of any length are rendered in full, without a shuffle. Empty input
    returns an empty DataFrame.
    """
    return pages_df.withColumn("text", visible_text("html", padding)).drop("html")
