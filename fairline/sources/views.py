"""Naming and registration of SQL temp views for models and tables."""

from pyspark.sql import DataFrame

DEFAULT_LAYER = "main"


def view_name(name: str, layer: str | None = None) -> str:
    """Return ``<layer>_<name>``, with the layer trimmed and no additional prefix."""
    return f"{(layer or '').strip() or DEFAULT_LAYER}_{name}"


def publish_view(df: DataFrame, name: str, layer: str | None = None) -> DataFrame:
    """Register ``df`` as a temp view under its layer-prefixed name and return it."""
    df.createOrReplaceTempView(view_name(name, layer))
    return df
