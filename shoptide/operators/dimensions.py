"""Dimension tables maintained from routed changes, and lookups against them.

A dimension table holds text columns keyed by one column (the rule's
``sink_pk``, default ``id``).  Changes are upserts applied in ``seq`` order: a
kept column present in the change, even as JSON null, takes the new value; an
absent column keeps its earlier value.  The state is kept in long form, one
row per (dim_table, row_key, column), so a change touching two columns writes
two cells and tables with open column lists need no schema change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.operators.changes import column_list, key_column, with_text_data

CELL_KEY = ["dim_table", "row_key", "column"]


def dimension_changes(routed: DataFrame) -> DataFrame:
    """hbase-routed changes with their row key and kept values as text.

    Columns: dim_table, key_column, row_key, seq, ts, attrs (map<string,string>).
    A change whose kept data lacks the key column (or holds null there) is ignored.
    """
    hbase = with_text_data(routed.where(F.col("sink_type") == "hbase"))
    key_col = key_column(F.col("sink_pk"))
    row_key = F.try_element_at(F.col("text_data"), key_col)
    return (hbase.select(F.col("sink_table").alias("dim_table"), key_col.alias("key_column"),
                         row_key.alias("row_key"), "seq", "ts", F.col("text_data").alias("attrs"))
            .where(F.col("row_key").isNotNull()))


def cells(dim_changes: DataFrame) -> DataFrame:
    """One row per written cell: dim_table, row_key, column, value, seq, ts."""
    return dim_changes.select("dim_table", "row_key", "seq", "ts",
                              F.explode("attrs").alias("column", "value"))


def final_state(dim_changes: DataFrame) -> DataFrame:
    """The dimension state after all changes: one row per (dim_table, row_key, column).

    Each cell takes the value of its highest-seq write.  The value is wrapped
    in a struct so a written JSON null wins over older values.
    """
    latest = F.max_by(F.struct("value"), "seq").getField("value")
    return cells(dim_changes).groupBy(*CELL_KEY).agg(latest.alias("value"))


def merge_state(current: DataFrame, dim_changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into an existing long-form state.

    Cells the batch writes take the batch's latest value; all other cells keep
    theirs.  Keys are never duplicated.
    """
    updates = final_state(dim_changes)
    kept = current.join(updates.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.select(*CELL_KEY, "value").unionByName(updates)


def dimension_rows(state: DataFrame, dim_table: str, columns: list[str]) -> DataFrame:
    """One wide row per key of ``dim_table``: row_key plus the requested text columns.

    A key whose row has none of these columns is still a row, with nulls.
    """
    picked = state.where(F.col("dim_table") == dim_table)
    return (picked.groupBy("row_key")
            .agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]))


def dimension_tables(state: DataFrame, columns: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Wide rows of several dimension tables from one pivot of the state.

    All tables are pivoted in a single aggregate keyed by (table, key), and
    each table is then selected by a column the aggregate computes.  A filter
    on an aggregate's result stays above it, so every table reads the same
    aggregate and its shuffle is computed once; filtering on the grouping
    key instead would be pushed below the aggregate and repeat it per table.
    Every table keeps all pivoted columns for the same reason: pruning each
    to its own columns would give each table a different aggregate.
    """
    wanted = sorted({c for cols in columns.values() for c in cols})
    pivot = (state.where(F.col("dim_table").isin(list(columns)))
             .groupBy(F.struct("dim_table", "row_key").alias("_row"))
             .agg(F.first("dim_table").alias("_table"),
                  *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in wanted])
             .select(F.col("_row.row_key").alias("row_key"), "_table", *wanted))
    return {table: pivot.where(F.col("_table") == table).select("row_key", *wanted) for table in columns}


def history(dim_changes: DataFrame) -> DataFrame:
    """Versions of every dimension row with validity intervals by change time.

    A change starts a version when it adds a column or gives one a different
    value; a change that alters nothing starts none.  ``attrs`` is the row's
    whole column map after the change.  The map at each version is rebuilt
    by carrying every column's latest value forward to the version's seq, in
    a window per (row, column), so no step pairs all changes of a row.
    """
    written = cells(dim_changes)
    per_cell = Window.partitionBy(*CELL_KEY).orderBy("seq")
    previous = F.lag(F.struct("value")).over(per_cell)
    changed = previous.isNull() | ~previous.getField("value").eqNullSafe(F.col("value"))
    versions = (written.withColumn("changed", changed)
                .groupBy("dim_table", "row_key", "seq", "ts")
                .agg(F.max("changed").alias("changed"))
                .where(F.col("changed")))
    per_row = Window.partitionBy("dim_table", "row_key").orderBy("seq")
    versions = versions.select(
        "dim_table", "row_key", F.col("seq").alias("change_seq"),
        F.row_number().over(per_row).cast("int").alias("version"),
        F.col("ts").alias("valid_from"), F.lead("ts").over(per_row).alias("valid_to"))
    row_columns = written.select(*CELL_KEY).distinct()
    markers = (versions.join(row_columns, ["dim_table", "row_key"])
               .select(*CELL_KEY, F.col("change_seq").alias("seq"), F.lit(1).alias("marker"),
                       F.lit(None).cast("string").alias("value")))
    timeline = written.select(*CELL_KEY, "seq", F.lit(0).alias("marker"), "value").unionByName(markers)
    carry = (Window.partitionBy(*CELL_KEY).orderBy("seq", "marker")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.when(F.col("marker") == 0, F.struct("value")), ignorenulls=True).over(carry)
    at_versions = (timeline.withColumn("carried", carried)
                   .where((F.col("marker") == 1) & F.col("carried").isNotNull())
                   .groupBy("dim_table", "row_key", F.col("seq").alias("change_seq"))
                   .agg(F.map_from_entries(F.collect_list(
                       F.struct("column", F.col("carried").getField("value")))).alias("attrs")))
    return (versions.join(at_versions, ["dim_table", "row_key", "change_seq"])
            .select("dim_table", "row_key", "version", "valid_from", "valid_to", "change_seq", "attrs"))


def first_match(dim_rows: DataFrame, on: str, columns: list[str]) -> DataFrame:
    """One dimension row per lookup value: of several matches, the lowest row key wins."""
    best = F.min(F.struct(F.col("row_key"), *[F.col(c) for c in columns if c != "row_key"]))
    return (dim_rows.where(F.col(on).isNotNull())
            .groupBy(F.col(on).alias("lookup_value")).agg(best.alias("hit"))
            .select("lookup_value", "hit.*"))


def lookup(probes: DataFrame, probe_key: Column, dim_rows: DataFrame, columns: list[str],
           on: str = "row_key") -> DataFrame:
    """Each probe with the attributes of its dimension row (null on a miss) and ``found``.

    Probes and dimension values compare as text; a null key matches nothing.
    Exactly one output row per probe.
    """
    hits = first_match(dim_rows, on, columns)
    joined = probes.withColumn("probe_value", probe_key.cast("string")).join(
        hits, F.col("probe_value") == F.col("lookup_value"), "left")
    return (joined.withColumn("found", F.col("lookup_value").isNotNull())
            .drop("probe_value", "lookup_value"))


def enrich(facts: DataFrame, dim_rows: DataFrame, key: Column, outputs: dict,
           on: str = "row_key", unique: bool = False) -> DataFrame:
    """Add dimension attributes to facts; the caller chooses the key and the outputs.

    ``outputs`` maps an output column to a dimension column name or to a
    function of the dimension columns.  A fact without a match passes
    unchanged: new output columns are null and existing ones keep their
    values.  With ``unique`` (the lookup column is the table's key) the
    dimension is joined as it is; otherwise the lowest row key wins among
    several matches.
    """
    dim_cols = [c for c in dim_rows.columns if c != on]
    hits = (dim_rows.where(F.col(on).isNotNull()).withColumnRenamed(on, "lookup_value") if unique
            else first_match(dim_rows, on, dim_cols))
    prefixed = hits.select(F.col("lookup_value").alias("_dim_key"),
                           *[F.col(c).alias(f"_dim_{c}") for c in dim_cols])
    joined = facts.withColumn("_fact_key", key.cast("string")).join(
        prefixed, F.col("_fact_key") == F.col("_dim_key"), "left")
    renames = {c: F.col(f"_dim_{c}") for c in dim_cols}
    matched = F.col("_dim_key").isNotNull()
    out = joined
    for name, expr in outputs.items():
        bound = _rebind(expr, renames)
        value = F.when(matched, bound).otherwise(F.col(name)) if name in facts.columns else F.when(matched, bound)
        out = out.withColumn(name, value)
    return out.drop("_fact_key", "_dim_key", *[f"_dim_{c}" for c in dim_cols])


def _rebind(expr, renames: dict[str, Column]) -> Column:
    """Resolve an output spec: a column name of the dimension, or a function of them."""
    if isinstance(expr, str):
        return renames[expr]
    if callable(expr):
        return expr(renames)
    raise TypeError("an output is a dimension column name or a function of the dimension columns")


def table_definitions(rules: DataFrame) -> DataFrame:
    """Dimension table definitions from the rules.

    Only an ``hbase`` rule for ``insert`` defines a table; when several name
    the same table, the one with the smallest source_table wins.  Columns:
    dim_table, key_column, column_list, options (sink_extend, never executed).
    """
    defining = rules.where((F.col("sink_type") == "hbase") & (F.col("operate_type") == "insert"))
    best = F.min_by(F.struct(key_column(F.col("sink_pk")).alias("key_column"),
                             column_list(F.col("sink_columns")).alias("column_list"),
                             F.col("sink_extend").alias("options")), F.col("source_table"))
    return (defining.groupBy(F.col("sink_table").alias("dim_table")).agg(best.alias("d"))
            .select("dim_table", "d.key_column", "d.column_list", "d.options"))
