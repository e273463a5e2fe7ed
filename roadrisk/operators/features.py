"""Accident-level feature engineering: the analytics layer.

Row-local features (calendar, severity, segment key, layout flags) are plain
column expressions and fuse into the scan stage.  Two steps depend on the data:

* the layout tokens define which flag columns exist, so their distinct slugs are
  aggregated in Spark and only that short list reaches the driver;
* rare causes are decided from cause frequencies against the row total.  The
  total is a scalar subquery, and the list that is joined back holds only the
  *frequent* causes — at most ``1 / threshold`` names (200 at 0.5 %), a size
  bound that makes the broadcast safe whatever the data volume.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.text import q, slug_sql, trim_unicode, trim_unicode_sql
from roadrisk.schema import EXPECTED_LAYOUT_FLAGS, FEATURE_COLUMNS, SEVERITY_CLASSES, SHIFTS, TRUSTED_COLUMNS

# Fase-do-dia values that count as low light.
LOW_LIGHT_PHASES: list[str] = ["Amanhecer", "Anoitecer", "Plena Noite"]

# Last hour (inclusive) of each shift, Madrugada to Tarde; later hours are Noite.
SHIFT_LAST_HOURS: list[int] = [5, 11, 17]

WEEKEND_DAYS: list[int] = [6, 7]

OTHER_CAUSES = "Outros"


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters of the analytics features; the defaults are the published method."""

    weight_deaths: int = 12
    weight_serious: int = 6
    weight_light: int = 2
    class_edges: tuple[float, ...] = (2, 8, 20)
    class_labels: tuple[str, ...] = tuple(SEVERITY_CLASSES)
    km_bin: int = 1
    layout_column: str = "tracado_via"
    layout_separator: str = ";"
    rare_threshold: float = 0.005
    max_layout_flags: int = 256
    low_light: tuple[str, ...] = tuple(LOW_LIGHT_PHASES)
    extra: dict = field(default_factory=dict)


DEFAULT_SPEC = FeatureSpec()


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


def add_calendar(df: DataFrame) -> DataFrame:
    """Hour, month, quarter, ISO weekday (1 = Monday), weekend flag and shift."""
    hora = "try_cast(substring(horario, 1, 2) AS INT)"
    turno = "CASE " + " ".join(
        f"WHEN {hora} <= {last} THEN '{name}'" for last, name in zip(SHIFT_LAST_HOURS, SHIFTS[:-1])
    ) + f" ELSE '{SHIFTS[-1]}' END"
    return df.withColumns(
        {
            "hora": F.expr(hora),
            "mes": F.expr("CAST(month(data) AS INT)"),
            "trimestre": F.expr("CAST(quarter(data) AS INT)"),
            "dia_da_semana": F.expr("CAST(weekday(data) + 1 AS INT)"),
            "fim_de_semana": F.expr(f"weekday(data) + 1 IN ({_sql_list(WEEKEND_DAYS)})"),
            "turno": F.expr(turno),
        }
    )


def severity_index_sql(spec: FeatureSpec = DEFAULT_SPEC) -> str:
    """Weighted victim index; null when any part is null or the sum is beyond any real accident."""
    parts = [("mortos", spec.weight_deaths), ("feridos_graves", spec.weight_serious), ("feridos_leves", spec.weight_light)]
    return f"TRY_CAST({' + '.join(f'CAST({name} AS BIGINT) * {weight}' for name, weight in parts)} AS INT)"


def cut_sql(expr: str, edges, labels) -> str:
    """Ordinal bins with inclusive upper edges; above the last edge and null take the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("cut needs exactly one more label than edges")
    whens = " ".join(f"WHEN {expr} <= {float(e)!r} THEN '{lab}'" for e, lab in zip(edges, labels))
    return f"CASE {whens} ELSE '{labels[-1]}' END"


def add_severity(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Severity index, fatal and low-light flags, ordinal severity class."""
    df = df.withColumn("indice_gravidade", F.expr(severity_index_sql(spec)))
    return df.withColumns(
        {
            "fatal": F.expr("mortos > 0"),
            "periodo_noturno": F.expr(f"fase_dia IN ({_sql_list(spec.low_light)})"),
            "classe_gravidade": F.expr(cut_sql("indice_gravidade", spec.class_edges, spec.class_labels)),
        }
    )


def add_segment(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Kilometre bin and segment key ``uf_br_bin`` (null when a part is null)."""
    df = df.withColumn("km_faixa", F.expr(f"TRY_CAST(floor(km / {spec.km_bin}) * {spec.km_bin} AS INT)"))
    return df.withColumn("trecho", F.expr("concat(uf, '_', br, '_', CAST(km_faixa AS STRING))"))


def _tokens_sql(expr: str, separator: str) -> str:
    """Distinct trimmed non-empty pieces of a multi-valued field."""
    sep = re.escape(separator).replace("\\", "\\\\").replace("'", "\\'")
    return (
        f"array_distinct(filter(transform(split({expr}, '{sep}'), x -> {trim_unicode_sql('x')}), x -> x != ''))"
    )


def _tokens(c: Column, separator: str) -> Column:
    pieces = F.transform(F.split(c, re.escape(separator)), trim_unicode)
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def layout_tokens(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct layout tokens, the flag column each becomes and the rows holding it; each distinct field is split once."""
    fields = df.groupBy(q(spec.layout_column)).agg(F.count(F.lit(1)).alias("linhas"))
    exploded = fields.select(F.explode(F.expr(_tokens_sql(q(spec.layout_column), spec.layout_separator))).alias("token"), "linhas")
    return (
        exploded.groupBy("token")
        .agg(F.sum("linhas").alias("linhas"))
        .select("token", F.expr(f"concat('tem_', {slug_sql('token')})").alias("coluna"), "linhas")
    )


def discover_layout_flags(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """Flag column names for the layout tokens present, expected flags first.

    Only the distinct flag names reach the driver; a guard refuses an
    implausibly large set instead of creating thousands of columns.
    """
    names = layout_tokens(df, spec).select("coluna").distinct().limit(spec.max_layout_flags + 1)
    found = sorted(r["coluna"] for r in names.collect())
    if len(found) > spec.max_layout_flags:
        raise ValueError(
            f"more than {spec.max_layout_flags} distinct layout tokens in {spec.layout_column}; "
            "raise FeatureSpec.max_layout_flags if this is expected"
        )
    known = [f for f in EXPECTED_LAYOUT_FLAGS if f in found]
    return known + [f for f in found if f not in known]


def add_layout_flags(df: DataFrame, flags: list[str], spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One boolean per flag: the row holds a token whose slug is that flag's."""
    tokens = _tokens_sql(q(spec.layout_column), spec.layout_separator)
    df = df.withColumn("_layout_slugs", F.expr(f"transform({tokens}, x -> {slug_sql('x')})"))
    df = df.withColumns({f: F.array_contains("_layout_slugs", F.lit(f[len("tem_") :])) for f in flags})
    return df.drop("_layout_slugs")


def cause_frequencies(df: DataFrame, cause: str = "causa_acidente") -> DataFrame:
    """Rows per cause and their share of all rows (total as a scalar subquery)."""
    total = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(cause)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / total)
    )


def rare_causes(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, cause: str = "causa_acidente") -> DataFrame:
    """Causes whose share of rows is strictly below the threshold."""
    return cause_frequencies(df, cause).where(F.col("share") < spec.rare_threshold).select(cause, "n", "share")


def group_rare_causes(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, cause: str = "causa_acidente") -> DataFrame:
    """``causa_acidente_agrupada``: the cause, or ``Outros`` when it is rare.

    The frequent list has at most ``1 / threshold`` entries, so it is broadcast.
    """
    frequent = (
        cause_frequencies(df, cause)
        .where((F.col("share") >= spec.rare_threshold) & F.col(cause).isNotNull())
        .select(F.col(cause).alias("_frequent_cause"))
    )
    joined = df.join(F.broadcast(frequent), F.col(cause) == F.col("_frequent_cause"), "left")
    grouped = F.when(F.col(cause).isNull(), F.lit(None).cast("string")).when(
        F.col("_frequent_cause").isNull(), F.lit(OTHER_CAUSES)
    ).otherwise(F.col(cause))
    return joined.withColumn(f"{cause}_agrupada", grouped).drop("_frequent_cause")


def row_features(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Calendar, severity and segment features: row-local, no data-dependent step."""
    return df.transform(add_calendar).transform(add_severity, spec).transform(add_segment, spec)


def build_features(
    trusted: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, flags: list[str] | None = None
) -> tuple[DataFrame, dict]:
    """The analytics accident layer and its metadata.

    ``flags`` may be passed to reuse an earlier discovery (e.g. for a stream);
    otherwise they are discovered from ``trusted``.
    """
    if flags is None:
        flags = discover_layout_flags(trusted, spec)
    df = row_features(trusted, spec)
    df = add_layout_flags(df, flags, spec)
    df = group_rare_causes(df, spec)
    base = [c for c in trusted.columns]
    feature_cols = FEATURE_COLUMNS
    df = df.select(*base, *feature_cols, *[q(f) for f in flags], "causa_acidente_agrupada")
    meta = {
        "weights": {"mortos": spec.weight_deaths, "feridos_graves": spec.weight_serious, "feridos_leves": spec.weight_light},
        "class_edges": list(spec.class_edges),
        "km_bin": spec.km_bin,
        "layout_flags": flags,
        "rare_threshold": spec.rare_threshold,
    }
    return df, meta
