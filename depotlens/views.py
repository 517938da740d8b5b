"""Temporary views and functions for ad hoc Spark SQL queries.

::

    register_views(spark, source)
    register_functions(spark)
    spark.sql('''
        SELECT item_type, avg(vector_distance(
            vector_embedding(weight_category), (SELECT vector_embedding('heavy')), 'cosine'))
        FROM supply_items GROUP BY item_type''')

Put a constant phrase in a scalar subquery, as above, to embed it once rather than once per batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from depotlens.embedding.columns import embedding_udf
from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.functions.matrices import DISTANCES
from depotlens.functions.vectors import distance_sql
from depotlens.plans.network import VERTEX_LABELS, build_supply_chain_graph
from depotlens.schema import CORE_TABLES, VECTOR_TYPE
from depotlens.sources.feeds import Source, read_table


def register_views(spark: SparkSession, source: Source) -> None:
    """Register a temp view per ``source`` table, plus ``graph_vertices`` and ``graph_edges``."""
    table_names = (
        source if isinstance(source, Mapping) else [spec.name for spec in CORE_TABLES]
    )
    tables = {name: read_table(spark, source, name) for name in table_names}
    if tables.keys() >= set(VERTEX_LABELS):
        graph = build_supply_chain_graph(spark, tables)
        tables |= {"graph_vertices": graph.vertices(), "graph_edges": graph.match()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_functions(spark: SparkSession, encoder: Encoder = WORD_HASH) -> None:
    """Register ``vector_embedding(text)`` and ``vector_distance(one, other, metric)``."""
    spark.udf.register("vector_embedding", embedding_udf(encoder))
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN {distance_sql('one', 'other', metric)}"
        for metric in DISTANCES
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
        vector_distance(one {VECTOR_TYPE}, other {VECTOR_TYPE}, metric string) RETURNS double
        RETURN CASE lower(metric) {when_clauses} ELSE raise_error('unknown metric ' || metric) END"""
    )
