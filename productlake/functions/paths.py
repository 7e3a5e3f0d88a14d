"""SQL expressions on ``category_path``, an array of (id, name, url) ordered from the top-level category down.

The first three entries are the main, middle and granular categories; any others are ignored. In a shorter
path, the last category also serves as the granular one.
"""

_FIRST, _SECOND, _THIRD = (
    f"IF(get(category_path, {n}).id IS NULL, NULL, get(category_path, {n}))"
    for n in range(3)
)

CATEGORY_EXPR_BY_TIER = {
    "main": _FIRST,
    "middle": _SECOND,
    "granular": f"coalesce({_THIRD}, {_SECOND}, {_FIRST})",
}
PARENT_ID_EXPR_BY_TIER = {
    "main": "CAST(NULL AS string)",
    "middle": "get(category_path, 0).id",
    "granular": "get(category_path, 1).id",
}
GRANULAR_ID_EXPR = "coalesce(get(category_path, 2).id, get(category_path, 1).id, get(category_path, 0).id)"

IS_PATH_MISSING = "coalesce(array_size(category_path), 0) = 0"
IS_PATH_INCOMPLETE = "exists(slice(category_path, 1, 3), c -> c.id IS NULL OR c.name IS NULL OR c.url IS NULL)"
IS_PATH_VALID = f"NOT ({IS_PATH_MISSING} OR {IS_PATH_INCOMPLETE})"
