"""In-memory link graph traversal for crawl runs that fit in a single task.

``operators.traversal`` decides which runs are small enough and traverses the rest with joins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from productlake.functions.batched import apply_to_batches

_DISTANCE_SCHEMA = (
    StructType()
    .add("seed", StringType())
    .add("url", StringType())
    .add("hops", IntegerType())
)
_CHAIN_END_SCHEMA = (
    StructType()
    .add("url", StringType())
    .add("pages_ahead", IntegerType())
    .add("last_url", StringType())
    .add("outcome", StringType())
)


def compute_seed_distances(pages: Column | str, seeds: Column | str) -> Column:
    """Return (seed, url, hops) for each page reachable from a seed. ``pages`` is an array of (url, targets)."""
    run = F.named_struct(F.lit("pages"), pages, F.lit("seeds"), seeds)
    return apply_to_batches(_search_breadth_first, run, ArrayType(_DISTANCE_SCHEMA))


def resolve_chain_ends(pages: Column | str) -> Column:
    """Return (url, pages_ahead, last_url, outcome) for each page. ``pages`` is an array of (url, next_url)."""
    return apply_to_batches(_find_chain_ends, pages, ArrayType(_CHAIN_END_SCHEMA))


def _search_breadth_first(runs):
    for run in runs:
        adjacency = {}
        for page in run["pages"]:
            adjacency.setdefault(page["url"], []).extend(page["targets"])
        distances = []
        for seed in adjacency.keys() & run["seeds"]:
            hops, queue = {seed: 0}, [seed]
            for url in queue:
                for target in adjacency[url]:
                    if target in adjacency and target not in hops:
                        hops[target] = hops[url] + 1
                        queue.append(target)
            distances.extend((seed, url, hops[url]) for url in queue)
        yield distances


def _find_chain_ends(runs):
    for pages in runs:
        successors = {page["url"]: page["next_url"] for page in pages}
        chain_ends = {}
        for url in successors:
            path_index = {}
            while url in successors and url not in chain_ends and url not in path_index:
                path_index[url] = len(path_index)
                url = successors[url]
            path = list(path_index)
            if url in path_index:
                path, cycle = path[: path_index[url]], path[path_index[url] :]
                chain_ends.update(
                    (page, (len(cycle), cycle[i - 1], "loop"))
                    for i, page in enumerate(cycle)
                )
            pages_ahead, last_url, outcome = chain_ends.get(url) or (
                0,
                path[-1],
                "end" if url is None else "missing",
            )
            chain_ends.update(
                (page, (pages_ahead + len(path) - i, last_url, outcome))
                for i, page in enumerate(path)
            )
        yield [(url, *chain_end) for url, chain_end in chain_ends.items()]
