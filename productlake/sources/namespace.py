"""Register a store's tables in the Spark catalog so they can be queried by name in SQL."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

from productlake.sources.folders import TableFolder


def create_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the namespace for the store at ``root`` if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(root)}"
    )
    if unquote(spark.catalog.getDatabase(namespace).locationUri) != unquote(root):
        raise ValueError(
            f"The namespace {namespace} belongs to another folder than {root}."
        )


def register_table(folder: TableFolder, name: str) -> None:
    """Register the table's current state as an external table, or as a view if it has multiple layers or amendments."""
    spark = folder.spark
    columns = ", ".join(folder.table.stored_columns)
    if folder.below is None and not folder.is_amended():
        _register_external_table(
            spark, name, folder.path, folder.schema, folder.partition_by
        )
        return
    layer_queries, amendment_queries = [], []
    for index, layer in enumerate(reversed(folder.layers)):
        _register_external_table(
            spark,
            layer_table := f"{name}_layer_{index}",
            layer.path,
            layer.schema,
            layer.partition_by,
        )
        layer_queries.append(f"SELECT {columns} FROM {layer_table}")
        if layer.is_amended():
            _register_external_table(
                spark,
                f"{layer_table}_amendments",
                layer.amendments_path,
                layer.amendments_schema,
                layer.partition_by,
            )
            amendment_queries.append(
                f"SELECT {columns}, revision, is_removed FROM {layer_table}_amendments"
            )
    query = " UNION ALL ".join(layer_queries)
    if amendment_queries:
        query = folder.amended_sql(
            f"({query})", f"({' UNION ALL '.join(amendment_queries)})"
        )
    _drop_if_outdated(
        spark,
        name,
        version := f"generation {folder.generation}, {len(amendment_queries)} amended",
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} COMMENT '{version}' AS {query}")


def _register_external_table(
    spark: SparkSession, name: str, path: str, schema: str, partition_by: list[str]
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    _drop_if_outdated(spark, name, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {partition_clause} "
        f"COMMENT {_quote_sql_string(path)} LOCATION {_quote_sql_string(path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _drop_if_outdated(spark: SparkSession, name: str, expected_comment: str) -> None:
    """Drop a table or view whose comment is outdated. Raise for a managed table, as dropping it deletes its files."""
    if (
        spark.catalog.tableExists(name)
        and (entry := spark.catalog.getTable(name)).description != expected_comment
    ):
        if entry.tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table, not one of this store's.")
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
