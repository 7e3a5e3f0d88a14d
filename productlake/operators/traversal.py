"""Traverse the link graph of each crawl run, with cycle handling and no depth limit.

Most runs are small enough to traverse within one task after a single shuffle. Run sizes are computed
first, and any run too large for one task is traversed with iterative joins instead. The joins use
pointer jumping along next links, so a chain of n pages takes about log2(n) iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.links import compute_seed_distances, resolve_chain_ends
from productlake.operators.keyed import lookup_join, union_all
from productlake.session import run_in_parallel, task_rows
from productlake.sources.files import Scratch, materialize

PAGE_KEY = ["run_id", "url"]


def compute_link_distances(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (run_id, seed, url, hops): the shortest distance from each seed to each reachable page in its run.

    ``pages`` has run_id, url, next_url and, optionally, an array ``other_urls``; ``seeds`` has distinct
    pairs of run_id and seed. Links and seeds with no matching page are ignored. Both inputs are read more
    than once.
    """
    other_urls_expr = (
        "coalesce(other_urls, array())" if "other_urls" in pages.columns else "array()"
    )
    pages = pages.selectExpr(
        *PAGE_KEY,
        "next_url",
        f"array_compact(concat(array(next_url), {other_urls_expr})) AS targets",
    )
    pages_and_seeds = union_all([pages, seeds.select("run_id", "seed")])
    cost_expr = "coalesce(sum(1 + array_size(targets)), 0) * greatest(count(seed), 1D) + count(seed)"
    return _dispatch_by_run_size(
        pages_and_seeds, cost_expr, _distances_in_tasks, _distances_by_joins
    )


def find_chain_ends(pages: DataFrame) -> DataFrame:
    """Follow each page's next links to the end and return (run_id, url, pages_ahead, last_url, outcome).

    ``pages_ahead`` counts the distinct pages reached, including the starting page. ``outcome`` describes the
    last page's next link: absent (``end``), to a page not in the run (``missing``) or to a visited page
    (``loop``). ``pages`` has one row of run_id, url and next_url per page and is read more than once.
    """
    return _dispatch_by_run_size(
        pages.select(*PAGE_KEY, "next_url"),
        "count(*)",
        _chain_ends_in_tasks,
        _chain_ends_by_joins,
    )


def _dispatch_by_run_size(
    df: DataFrame,
    cost_expr: str,
    traverse_in_tasks: Callable[[DataFrame], DataFrame],
    traverse_by_joins: Callable[[DataFrame, int, Scratch], DataFrame],
) -> DataFrame:
    spark = df.sparkSession
    run_sizes = df.groupBy("run_id").agg(
        F.expr(f"{cost_expr} AS work"), F.expr("count(url) AS pages")
    )
    large_runs = run_sizes.filter(f"work > {task_rows(spark)}")
    max_pages = large_runs.selectExpr("max(pages)").first()[0]
    if max_pages is None:
        return traverse_in_tasks(df)
    large_runs = materialize(large_runs.select("run_id"))
    with Scratch(spark) as scratch:
        large_run_rows = scratch.hold(
            lookup_join(df, large_runs, ["run_id"], "left_semi")
        )
        large_run_results = materialize(
            traverse_by_joins(large_run_rows, max_pages, scratch)
        )
    return traverse_in_tasks(
        lookup_join(df, large_runs, ["run_id"], "left_anti")
    ).unionByName(large_run_results)


def _distances_in_tasks(members: DataFrame) -> DataFrame:
    runs = members.groupBy("run_id").agg(
        F.expr("collect_list(IF(url IS NULL, NULL, struct(url, targets))) AS pages"),
        F.expr("collect_list(seed) AS seeds"),
    )
    distances = runs.select(
        "run_id", compute_seed_distances("pages", "seeds").alias("found")
    )
    return distances.selectExpr("run_id", "inline(found)")


def _distances_by_joins(
    members: DataFrame, most_pages: int, scratch: Scratch
) -> DataFrame:
    """Relax edges until distances converge, adding shortcuts that span twice as many next links each iteration."""
    pages = members.filter("url IS NOT NULL")
    edge_dfs = [
        pages.selectExpr(*PAGE_KEY, "explode(targets) AS target", "1 AS length")
    ]
    shortcuts = pages.filter("next_url IS NOT NULL").selectExpr(
        *PAGE_KEY, "next_url AS target"
    )
    shortcut_length = 1
    distances = members.filter("seed IS NOT NULL").selectExpr(
        "run_id", "seed", "seed AS url", "0 AS hops", "true AS improved"
    )
    while not distances.filter("improved").isEmpty():
        candidates = lookup_join(
            distances.filter("improved"), union_all(edge_dfs), PAGE_KEY, "inner"
        )
        candidates = candidates.selectExpr(
            "run_id", "seed", "target AS url", "hops + length AS offered"
        )
        min_distances = (
            union_all([distances, candidates])
            .groupBy("run_id", "seed", "url")
            .agg(F.expr("min(hops) AS known"), F.expr("min(offered) AS offered"))
            .selectExpr(
                "run_id", "seed", "url", "least(known, offered) AS hops", "known"
            )
            .selectExpr(
                "run_id", "seed", "url", "hops", "NOT (hops <=> known) AS improved"
            )
        )
        if 2 * shortcut_length < most_pages:
            midpoints = shortcuts.selectExpr("run_id", "url AS origin", "target AS url")
            doubled_shortcuts = lookup_join(
                midpoints, shortcuts, PAGE_KEY, "inner"
            ).selectExpr("run_id", "origin AS url", "target")
            distances, shortcuts = run_in_parallel(
                members.sparkSession,
                lambda: scratch.hold(min_distances),
                lambda: scratch.hold(doubled_shortcuts),
            )
            shortcut_length *= 2
            edge_dfs.append(shortcuts.selectExpr("*", f"{shortcut_length} AS length"))
        else:
            distances = scratch.hold(min_distances)
    return lookup_join(
        distances.drop("improved"), pages.select(*PAGE_KEY), PAGE_KEY, "left_semi"
    )


def _chain_ends_in_tasks(pages: DataFrame) -> DataFrame:
    runs = pages.groupBy("run_id").agg(
        F.expr("collect_list(struct(url, next_url)) AS pages")
    )
    return runs.select("run_id", resolve_chain_ends("pages").alias("found")).selectExpr(
        "run_id", "inline(found)"
    )


def _chain_ends_by_joins(
    pages: DataFrame, most_pages: int, scratch: Scratch
) -> DataFrame:
    """Resolve each page to the first terminal or cycle page in its chain, then join that page's outcome."""
    successor_lookup = pages.selectExpr("run_id", "url AS next_url", "url AS successor")
    pages = scratch.hold(lookup_join(pages, successor_lookup, ["run_id", "next_url"]))
    outcomes = pages.filter("successor IS NULL").selectExpr(
        "run_id",
        "url AS ahead",
        "1L AS pages",
        "url AS last_url",
        "IF(next_url IS NULL, 'end', 'missing') AS outcome",
    )
    pointers = _follow_successors(pages, most_pages, scratch)
    unresolved = pointers.filter("moving")
    if not unresolved.isEmpty():
        # A pointer still moving after more steps than there are pages has traversed an entire cycle,
        # so for pages on that cycle the minimum url visited serves as the cycle id.
        cycle_pages = unresolved.join(
            unresolved.selectExpr("run_id", "ahead AS url").distinct(),
            PAGE_KEY,
            "left_semi",
        )
        cycle_pages = scratch.hold(
            cycle_pages.select(*PAGE_KEY, "lowest").join(pages, PAGE_KEY)
        )
        cycle_lengths = cycle_pages.groupBy("run_id", "lowest").agg(
            F.expr("count(*) AS pages")
        )
        outcomes = outcomes.unionByName(
            lookup_join(
                cycle_pages, cycle_lengths, ["run_id", "lowest"], "inner"
            ).selectExpr(
                "run_id",
                "successor AS ahead",
                "pages",
                "url AS last_url",
                "'loop' AS outcome",
            )
        )
        pointers = _follow_successors(
            union_all(
                [
                    pages.join(cycle_pages, PAGE_KEY, "left_anti"),
                    cycle_pages.select(*PAGE_KEY),
                ]
            ),
            most_pages,
            scratch,
        )
    return lookup_join(pointers, outcomes, ["run_id", "ahead"], "inner").selectExpr(
        *PAGE_KEY, "CAST(steps + pages AS int) AS pages_ahead", "last_url", "outcome"
    )


def _follow_successors(
    pages: DataFrame, most_pages: int, scratch: Scratch
) -> DataFrame:
    """Return each page's terminal page or, if still ``moving``, the page reached after over ``most_pages`` steps."""
    pointers = pages.selectExpr(
        *PAGE_KEY,
        "coalesce(successor, url) AS ahead",
        "IF(successor IS NULL, 0L, 1L) AS steps",
        "url AS lowest",
        "successor IS NOT NULL AS moving",
    )
    for _ in range(most_pages.bit_length()):
        if pointers.filter("moving").isEmpty():
            break
        next_pointers = pointers.selectExpr(
            "run_id", "url AS ahead", "struct(ahead, steps, lowest, moving) AS onward"
        )
        advanced_pointers = lookup_join(
            pointers.filter("moving"), next_pointers, ["run_id", "ahead"], "inner"
        ).selectExpr(
            *PAGE_KEY,
            "onward.ahead",
            "steps + onward.steps AS steps",
            "least(lowest, onward.lowest) AS lowest",
            "onward.moving",
        )
        pointers = scratch.hold(
            pointers.filter("NOT moving").unionByName(advanced_pointers)
        )
    return pointers
