"""A directed, labelled property graph defined as a view over tables. Patterns run as joins.

Keys are unique within a label, so a vertex or edge is identified by its label and key together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from depotlens.operators.conform import join_reasons, with_validation_result
from depotlens.operators.joins import lookup, disable_broadcast_if_large, union_all
from depotlens.operators.partitioning import deduplicate_by_key
from depotlens.session import run_concurrently
from depotlens.sources.stored import StoredTable
from depotlens.sources.versions import read_latest_version, publish_version

_EDGE_ID_COLUMNS = (
    "edge_label",
    "edge_id",
    "source_label",
    "source_id",
    "target_label",
    "target_id",
)
_lookup_endpoint = partial(lookup, by_files=True)


@dataclass(frozen=True)
class VertexTable:
    """A table with one vertex per ``key`` in ``rows``. The graph exposes only ``properties``.

    Set ``repeats`` if ``rows`` may contain duplicates.
    """

    label: str
    rows: DataFrame
    key: str
    properties: Sequence[str]
    repeats: bool = False


@dataclass(frozen=True)
class EdgeTable:
    """A table with one edge per ``key`` in ``rows``, provided that both endpoints exist.

    ``source`` and ``target`` name the columns that hold the endpoint keys. ``rows`` may be a
    dedicated edge table, or the same DataFrame object as a vertex table that has a foreign key.
    """

    label: str
    rows: DataFrame
    key: str
    source_label: str
    source: str
    target_label: str
    target: str
    properties: Sequence[str] = ()
    repeats: bool = False


class PropertyGraph:
    def __init__(self, vertices: Iterable[VertexTable], edges: Iterable[EdgeTable]):
        self.vertex_tables = {table.label: table for table in vertices}
        self.edge_tables = {table.label: table for table in edges}

    def vertices(self) -> DataFrame:
        """Return ``vertex_label``, ``vertex_id`` and all properties (null if a label lacks one)."""
        return union_all(
            _deduplicate_rows(table).selectExpr(
                f"'{table.label}' AS vertex_label",
                f"{table.key} AS vertex_id",
                *table.properties,
            )
            for table in self.vertex_tables.values()
        )

    def match(
        self,
        edge_label: str | None = None,
        *,
        source: Sequence[str] = (),
        edge: Sequence[str] = (),
        target: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per match of ``(source)-[edge]->(target)``, for one or all edge labels.

        The labels and IDs of the edge and its endpoints are followed by the requested properties,
        named ``source_<name>`` and so on. A property is null for elements that do not have it.
        """
        requested = {"source": source, "edge": edge, "target": target}
        for role, names in requested.items():
            self._require(
                names, self.edge_tables if role == "edge" else self.vertex_tables
            )
        matches = union_all(
            _lookup_endpoint(
                edges,
                self._end(label, "target", target),
                "target_id",
                spread_by="edge_id",
                skewed_like=self._named_targets(label),
            )
            for label, edges in self._edges_by_target(edge_label, source, edge).items()
        )
        columns = [
            *_EDGE_ID_COLUMNS,
            *(f"{role}_{name}" for role in requested for name in requested[role]),
        ]
        return matches.selectExpr(
            *(c if c in matches.columns else f"NULL AS {c}" for c in columns)
        )

    def in_degrees(self, label: str) -> DataFrame:
        """Return ``target_id`` and in-degree per edge label for ``label`` vertices with in-edges.

        Edges are aggregated before the join that validates their target, so a high-degree vertex
        is a single row in that join.
        """
        count_exprs = (
            expr(f"count_if(edge_label = '{table.label}') AS {table.label}")
            for table in self.edge_tables.values()
            if table.target_label == label
        )
        edge_counts = (
            self._edges_by_target(None)[label].groupBy("target_id").agg(*count_exprs)
        )
        return edge_counts.join(
            disable_broadcast_if_large(self._end(label, "target")), "target_id"
        )

    def degrees(self) -> DataFrame:
        """Return each vertex's ``in_degree`` and ``out_degree``, counting every parallel edge."""
        endpoints = self.match().selectExpr(
            "stack(2, source_label, source_id, 0, 1, target_label, target_id, 1, 0)"
        )
        # The aggregation already merges duplicate vertices, so skip the deduplication shuffle.
        all_vertices = (
            table.rows.selectExpr(
                f"'{label}' vertex_label",
                f"{table.key} vertex_id",
                "0 incoming",
                "0 outgoing",
            )
            for label, table in self.vertex_tables.items()
        )
        return (
            union_all(all_vertices)
            .union(endpoints)
            .groupBy("vertex_label", "vertex_id")
            .agg(
                F.sum("incoming").alias("in_degree"),
                F.sum("outgoing").alias("out_degree"),
            )
        )

    def save_edges(
        self, folder: str, input_id: str | None = None
    ) -> dict[str, StoredTable]:
        """Write one table per edge label, quarantining rows with a missing endpoint.

        ``input_id`` identifies the graph's input. Tables already written from it are skipped.
        """
        return self._store(folder, self.edge_tables, self._checked_edges, input_id)

    def save(self, folder: str, input_id: str | None = None) -> dict[str, StoredTable]:
        """Write one table per label, as in ``save_edges``, then the definition for ``open``."""
        tables = self._store(
            folder, self.vertex_tables, _select_exposed_columns, input_id
        )
        stored_vertices = {label: table.read() for label, table in tables.items()}
        tables |= self._over(stored_vertices).save_edges(folder, input_id)
        definition = {
            "number": read_latest_version(self._spark, folder).get("number", 0) + 1,
            "vertices": [
                _table_definition(table) for table in self.vertex_tables.values()
            ],
            "edges": [_table_definition(table) for table in self.edge_tables.values()],
        }
        publish_version(self._spark, folder, definition)
        return tables

    @staticmethod
    def open(spark: SparkSession, folder: str) -> PropertyGraph:
        """Load a graph written by ``save``."""
        definition = read_latest_version(spark, folder)
        if not definition:
            raise FileNotFoundError(f"no graph is stored at {folder}")

        def read_rows(table: dict) -> DataFrame:
            return StoredTable(spark, f"{folder}/{table['label']}").read()

        return PropertyGraph(
            [
                VertexTable(rows=read_rows(table), **table)
                for table in definition["vertices"]
            ],
            [
                EdgeTable(rows=read_rows(table), **table)
                for table in definition["edges"]
            ],
        )

    @property
    def _spark(self) -> SparkSession:
        return next(iter(self.vertex_tables.values())).rows.sparkSession

    def _store(
        self, folder: str, tables: dict, build_rows: Callable, input_id: str | None
    ) -> dict[str, StoredTable]:
        def refresh_table(label: str) -> StoredTable:
            stored_table = StoredTable(self._spark, f"{folder}/{label}")
            stored_table.refresh(input_id, lambda: build_rows(tables[label]))
            return stored_table

        return dict(zip(tables, run_concurrently(self._spark, refresh_table, tables)))

    def _over(self, stored_vertices: dict[str, DataFrame]) -> PropertyGraph:
        """Return this graph backed by its stored vertices, to avoid deduplicating them again."""
        replacements = {
            id(table.rows): stored_vertices[label]
            for label, table in self.vertex_tables.items()
        }

        def rebind_table(table: VertexTable | EdgeTable) -> VertexTable | EdgeTable:
            df = replacements.get(id(table.rows))
            has_all_columns = df is not None and set(_exposed_columns(table)) <= set(
                df.columns
            )
            return replace(table, rows=df, repeats=False) if has_all_columns else table

        return PropertyGraph(
            map(rebind_table, self.vertex_tables.values()),
            map(rebind_table, self.edge_tables.values()),
        )

    def _checked_edges(self, table: EdgeTable) -> DataFrame:
        source_endpoints = (
            []
            if self._starts_at_own_row(table)
            else [(table.source, table.source_label)]
        )
        df, reasons = _select_exposed_columns(table), []
        for column, label in (*source_endpoints, (table.target, table.target_label)):
            vertex_keys = self._end(label, "end").selectExpr(
                f"end_id {column}", f"true _has_{column}"
            )
            df = _lookup_endpoint(
                df,
                vertex_keys,
                column,
                "left",
                spread_by=table.key,
                skewed_like=table.rows,
            )
            reasons.append(
                when(isnull(f"_has_{column}"), f"{column} is not in {label}")
            )
        validated = df.select(*_exposed_columns(table), join_reasons(reasons))
        return with_validation_result(
            validated, {name: col(name) for name in _exposed_columns(table)}
        )

    def _starts_at_own_row(self, table: EdgeTable) -> bool:
        """Return whether each edge row is also its source vertex, so no source join is needed."""
        vertices = self.vertex_tables[table.source_label]
        return table.rows is vertices.rows and table.source == vertices.key

    def _end(self, label: str, role: str, properties: Sequence[str] = ()) -> DataFrame:
        table = self.vertex_tables[label]
        property_exprs = (
            f"{name} AS {role}_{name}"
            for name in properties
            if name in table.properties
        )
        return _deduplicate_rows(table).selectExpr(
            f"{table.key} AS {role}_id", *property_exprs
        )

    def _named_targets(self, label: str) -> DataFrame:
        return union_all(
            table.rows.selectExpr(f"{table.target} AS target_id")
            for table in self.edge_tables.values()
            if table.target_label == label
        )

    def _edges_by_target(
        self,
        edge_label: str | None,
        source: Sequence[str] = (),
        edge: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Return the edges whose source vertex exists, grouped by target label."""
        selected_tables = (
            [self.edge_tables[edge_label]] if edge_label else self.edge_tables.values()
        )
        groups: dict[str, dict[tuple, list[EdgeTable]]] = {}
        for table in selected_tables:
            tables_by_df = groups.setdefault(table.target_label, {})
            tables_by_df.setdefault((id(table.rows), table.key), []).append(table)
        return {
            label: union_all(
                self._with_sources(tables, source, edge)
                for tables in tables_by_df.values()
            )
            for label, tables_by_df in groups.items()
        }

    def _with_sources(
        self, tables: list[EdgeTable], source: Sequence[str], edge: Sequence[str]
    ) -> DataFrame:
        """Build the edges for labels that share a DataFrame, in a single pass over it."""
        df, projections = _deduplicate_rows(tables[0]), []
        for index, table in enumerate(tables):
            source_properties = [
                n
                for n in source
                if n in self.vertex_tables[table.source_label].properties
            ]
            prefix, found_expr = "", "true"
            if not self._starts_at_own_row(table):
                prefix, found_expr = f"_end{index}_", f"_found{index}"
                endpoints = self._end(
                    table.source_label, f"_end{index}", source_properties
                )
                endpoints = endpoints.toDF(
                    table.source, *endpoints.columns[1:]
                ).withColumn(found_expr, lit(True))
                df = _lookup_endpoint(
                    df,
                    endpoints,
                    table.source,
                    "left",
                    spread_by=table.key,
                    skewed_like=table.rows,
                )
            projections.append(
                {
                    "_found": found_expr,
                    "edge_label": f"'{table.label}'",
                    "edge_id": table.key,
                    "source_label": f"'{table.source_label}'",
                    "source_id": table.source,
                    "target_label": f"'{table.target_label}'",
                    "target_id": table.target,
                }
                | {f"source_{name}": prefix + name for name in source_properties}
                | {f"edge_{name}": name for name in edge if name in table.properties}
            )
        names = list(
            dict.fromkeys(name for projection in projections for name in projection)
        )
        values = ", ".join(
            projection.get(name, "NULL") for projection in projections for name in names
        )
        edges = df.selectExpr(
            f"stack({len(projections)}, {values}) AS ({', '.join(names)})"
        )
        return edges.filter("_found").drop("_found")

    @staticmethod
    def _require(names: Sequence[str], tables: dict) -> None:
        unknown = set(names).difference(
            *(table.properties for table in tables.values())
        )
        if unknown:
            raise ValueError(
                f"the graph exposes no property {', '.join(sorted(unknown))}"
            )


def _deduplicate_rows(table: VertexTable | EdgeTable) -> DataFrame:
    return deduplicate_by_key(table.rows, table.key) if table.repeats else table.rows


def _exposed_columns(table: VertexTable | EdgeTable) -> list[str]:
    endpoint_cols = (table.source, table.target) if isinstance(table, EdgeTable) else ()
    return list(dict.fromkeys([table.key, *endpoint_cols, *table.properties]))


def _select_exposed_columns(table: VertexTable | EdgeTable) -> DataFrame:
    return _deduplicate_rows(table).select(*_exposed_columns(table))


def _table_definition(table: VertexTable | EdgeTable) -> dict:
    return {
        name: value
        for name, value in vars(table).items()
        if name not in ("rows", "repeats")
    }
