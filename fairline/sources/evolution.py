"""Schema evolution: parse and profile feeds that add and drop fields over time."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    map_keys,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from fairline.functions.jsontext import STRICT_JSON_OPTIONS
from fairline.operators.ranking import union_by_name
from fairline.session import materialize
from fairline.sources.feeds import MARKET_BODY_SCHEMA, snake_case, cast_market_fields

# Nesting levels flattened per profiling pass; deeper objects and arrays need more passes.
LEVELS_PER_PASS = 8

# Columns reserved by the loader; a feed field with a colliding name is prefixed with "feed_".
LOADER_COLUMNS = ("market_id", "snapshot_ts", "snapshot_date", "loaded_at", "load_id")


def json_type(col_name: str) -> Column:
    """Return the JSON type of a VARIANT column: string, number, boolean, array, object or null."""
    return expr(f"""
        CASE left(to_json(`{col_name}`), 1)
            WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number'
        END
    """)


def explode_element_fields(pages: DataFrame) -> DataFrame:
    """Return one row per top-level field of each element, with ``field_name`` and ``json_type``."""
    elements = explode(
        from_json("body", "array<map<string, variant>>", STRICT_JSON_OPTIONS)
    )
    return (
        pages.select("snapshot_ts", elements.alias("element"))
        .select("snapshot_ts", explode("element").alias("field_name", "value"))
        .select("snapshot_ts", "field_name", json_type("value").alias("json_type"))
    )


def collect_field_names(pages: DataFrame) -> list[str]:
    """Collect the distinct top-level field names of the pages' elements, sorted."""
    elements = from_json("body", "array<map<string, string>>", STRICT_JSON_OPTIONS)
    page_fields = array_distinct(flatten(transform(elements, map_keys)))
    names_df = pages.select(explode(page_fields).alias("field_name")).distinct()
    return sorted(row.field_name for row in names_df.collect())


def parse_all_market_fields(pages: DataFrame) -> DataFrame:
    """Parse one row per market, with a snake_case column for each declared or undeclared field.

    Declared fields are cast to their bronze types. Undeclared fields are stored as VARIANT, which
    preserves the original value, so a change from string to number never causes a schema conflict
    between loads. Undeclared fields that normalize to the same name are coalesced into one column.
    """
    element_schema = DataType.fromDDL(MARKET_BODY_SCHEMA).elementType
    declared_fields = list(element_schema.names)
    reserved_names = {*map(snake_case, declared_fields), *LOADER_COLUMNS}
    aliases_by_column = defaultdict(list)
    aliases = list(declared_fields)
    for name in collect_field_names(pages):
        if name not in declared_fields:
            element_schema.add(name, VariantType())
            aliases.append(f"field_{len(aliases)}")
            column = snake_case(name)
            aliases_by_column[
                f"feed_{column}" if column in reserved_names else column
            ].append(aliases[-1])

    # Alias fields by position, because Spark cannot resolve names that differ only in case.
    fields = inline(
        from_json("body", ArrayType(element_schema), STRICT_JSON_OPTIONS)
    ).alias(*aliases)
    nullify_variant_null = "IF(is_variant_null({0}), NULL, {0})".format
    extra_columns = (
        f"coalesce({', '.join(map(nullify_variant_null, source_aliases))}) AS `{column}`"
        for column, source_aliases in aliases_by_column.items()
    )
    markets = pages.select("snapshot_ts", fields).selectExpr(
        "snapshot_ts", *declared_fields, *extra_columns
    )
    return cast_market_fields(markets)


def profile_elements(bronze_df: DataFrame) -> DataFrame:
    """Profile the values in a bronze table's raw ``element`` JSON per snapshot and ``field_path``.

    Paths are dot-separated field names without array indices. Only non-null scalars count as
    values. The minimum and maximum cover only values encoded as JSON numbers.
    """
    explode_children_sql = """inline(coalesce(
        transform(
            map_entries(try_cast(value AS MAP<STRING, VARIANT>)),
            field -> struct(concat_ws('.', field_path, field.key) AS field_path, field.value)
        ),
        transform(try_cast(value AS ARRAY<VARIANT>), item -> struct(field_path, item AS value)),
        array(struct(field_path, value))
    ))"""
    nodes = bronze_df.filter("element IS NOT NULL").selectExpr(
        "snapshot_ts",
        "monotonically_increasing_id() AS serial",
        "string(NULL) AS field_path",
        "try_parse_json(element) AS value",
    )
    leaves = []
    while not leaves or not nodes.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            nodes = nodes.selectExpr("snapshot_ts", "serial", explode_children_sql)
        nodes = materialize(nodes.withColumn("kind", json_type("value")))
        leaves.append(nodes.filter("kind IN ('string', 'number', 'boolean')"))
        nodes = nodes.filter("kind IN ('object', 'array')")
    numeric_value = expr("IF(kind = 'number', try_cast(value AS DOUBLE), NULL)")
    return (
        union_by_name(leaves)
        .groupBy("snapshot_ts", "field_path")
        .agg(
            count_distinct("serial").alias("elements"),
            count("*").alias("value_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )
    )
