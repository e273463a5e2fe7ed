"""Exploratory profiles of the trusted and analytics layers.

Each profile is a single aggregation pass rather than one scan per category or
per flag: several columns are unpivoted into
``(name, value)`` pairs (a narrow fan-out by a fixed column list) and grouped
once.  Totals are scalar subqueries, never cross joins, and small dimension
tables are broadcast only behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.measures import label_order, mean2, pct_true
from roadrisk.operators.ordered import positions, top_k
from roadrisk.schema import NOT_INFORMED, SEVERITY_CLASSES, SHIFTS, WEEKDAY_NAMES

# Categorical trusted columns profiled by the frequency table.
FREQUENCY_COLUMNS: list[str] = [
    "classificacao_acidente",
    "fase_dia",
    "tipo_pista",
    "uso_solo",
    "sentido_via",
    "dia_semana",
    "condicao_meteorologica",
    "tipo_acidente",
    "causa_acidente",
    "br",
    "municipio",
    "tracado_via",
]

# Outcome and condition columns of the cross-tabs, per layer.
TRUSTED_OUTCOME = "classificacao_acidente"
TRUSTED_CONDITIONS: list[str] = ["fase_dia", "condicao_meteorologica", "tipo_pista", "sentido_via"]
ANALYTICS_OUTCOME = "classe_gravidade"
ANALYTICS_CONDITIONS: list[str] = ["turno", "tipo_pista", "condicao_meteorologica", "uso_solo", "causa_acidente_agrupada"]


def row_count(df: DataFrame) -> Column:
    """Row total of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension table only after checking its size; otherwise join normally."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def unpivot_text(df: DataFrame, columns: Sequence[str], name: str = "coluna", value: str = "valor") -> DataFrame:
    """``(name, value)`` pairs for several columns, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select(F.col("_p.n").alias(name), F.col("_p.v").alias(value))


def severity_by(df: DataFrame, key: str | Column, name: str | None = None) -> DataFrame:
    """Rows, mean severity index (2 dp) and fatal share (2 dp) per value of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    alias = name or (key if isinstance(key, str) else "valor")
    return df.groupBy(k.alias(alias)).agg(
        F.count(F.lit(1)).alias("n"),
        mean2("indice_gravidade").alias("indice_medio"),
        pct_true("fatal").alias("pct_fatal"),
    )


def severity_by_shift(analytics: DataFrame) -> DataFrame:
    out = severity_by(analytics, "turno")
    return out.select("turno", label_order(F.col("turno"), SHIFTS).alias("ordem"), "n", "indice_medio", "pct_fatal")


def severity_weekday_vs_weekend(analytics: DataFrame) -> DataFrame:
    out = severity_by(analytics, "fim_de_semana")
    periodo = F.when(F.col("fim_de_semana"), "Fim de semana").otherwise("Dia útil")
    return out.select("fim_de_semana", periodo.alias("periodo"), "n", "indice_medio", "pct_fatal")


def severity_class_profile(analytics: DataFrame) -> DataFrame:
    out = analytics.groupBy("classe_gravidade").agg(
        F.count(F.lit(1)).alias("n"),
        pct_true("fatal").alias("pct_fatal"),
        mean2("indice_gravidade").alias("indice_medio"),
    )
    return out.select(
        "classe_gravidade", label_order(F.col("classe_gravidade"), SEVERITY_CLASSES).alias("ordem"), "n", "pct_fatal", "indice_medio"
    )


def class_distribution(df: DataFrame, class_col: str, level: str) -> DataFrame:
    """Rows and share per class, tagged with a level name."""
    counts = df.groupBy(F.col(class_col).alias("classe")).agg(F.count(F.lit(1)).alias("n"))
    total = row_count(df)
    return counts.select(
        F.lit(level).alias("nivel"),
        "classe",
        label_order(F.col("classe"), SEVERITY_CLASSES).alias("ordem"),
        "n",
        F.round(F.col("n") * 100.0 / total, 2).alias("pct"),
    )


def target_imbalance(analytics: DataFrame) -> DataFrame:
    """Rarest severity class, its share, the overall fatal share and the largest/smallest ratio."""
    counts = analytics.groupBy("classe_gravidade").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "ordem", label_order(F.col("classe_gravidade"), SEVERITY_CLASSES)
    )
    fatal = analytics.select(pct_true("fatal")).scalar()
    return counts.agg(
        F.sum("n").alias("linhas"),
        F.min_by("classe_gravidade", F.struct("n", "ordem")).alias("classe_rara"),
        F.min("n").alias("_min"),
        F.max("n").alias("_max"),
    ).select(
        "linhas",
        "classe_rara",
        F.round(F.col("_min") * 100.0 / F.col("linhas"), 2).alias("pct_classe_rara"),
        fatal.alias("pct_fatal"),
        F.round(F.col("_max") / F.col("_min"), 2).alias("razao_maior_menor"),
    )


def road_severity(analytics: DataFrame, min_accidents: int = 500) -> DataFrame:
    """Per road with enough accidents: volume, mean index, fatal share and count, two rankings.

    The rankings run over the aggregated road table (one row per road).
    """
    roads = analytics.groupBy("br").agg(
        F.count(F.lit(1)).alias("n"),
        mean2("indice_gravidade").alias("indice_medio"),
        pct_true("fatal").alias("pct_fatal"),
        F.count_if(F.col("fatal")).alias("qtd_fatais"),
    ).where(F.col("n") >= min_accidents)
    w1 = Window.orderBy(F.col("indice_medio").desc_nulls_last(), F.col("br").asc_nulls_first())
    w2 = Window.orderBy(F.col("qtd_fatais").desc_nulls_last(), F.col("br").asc_nulls_first())
    return roads.withColumns(
        {"rank_indice": F.row_number().over(w1).cast("int"), "rank_fatais": F.row_number().over(w2).cast("int")}
    )


def _cause_stats(analytics: DataFrame) -> DataFrame:
    key = "causa_acidente_agrupada"
    return analytics.groupBy(key).agg(
        F.count(F.lit(1)).alias("frequencia"),
        mean2("indice_gravidade").alias("indice_medio"),
        pct_true("fatal").alias("pct_fatal"),
    )


def cause_severity(analytics: DataFrame, min_rows: int = 200, k: int = 20) -> DataFrame:
    """Most severe grouped causes among causes with enough accidents."""
    stats = _cause_stats(analytics).where(F.col("frequencia") >= min_rows)
    order = [F.col("indice_medio").desc_nulls_last(), F.col("causa_acidente_agrupada").asc_nulls_first()]
    return top_k(stats, order, k).select("causa_acidente_agrupada", "frequencia", "indice_medio", "pct_fatal", "posicao")


def cause_top_by_frequency(analytics: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent grouped causes with their share, mean index and fatal share."""
    stats = _cause_stats(analytics).withColumn("pct", F.round(F.col("frequencia") * 100.0 / row_count(analytics), 2))
    order = [F.col("frequencia").desc(), F.col("causa_acidente_agrupada").asc_nulls_first()]
    return top_k(stats, order, k).select("causa_acidente_agrupada", "frequencia", "pct", "indice_medio", "pct_fatal", "posicao")


def layout_token_severity(analytics: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per layout flag with a true row: frequency, share of rows, mean index, fatal share (one pass)."""
    present = F.filter(F.array(*[F.when(F.col(f"`{f}`"), F.lit(f)) for f in flags]), lambda x: x.isNotNull())
    exploded = analytics.select(F.explode(present).alias("flag"), "indice_gravidade", "fatal")
    total = row_count(analytics)
    return exploded.groupBy("flag").agg(
        F.count(F.lit(1)).alias("frequencia"),
        mean2("indice_gravidade").alias("indice_medio"),
        pct_true("fatal").alias("pct_fatal"),
    ).select("flag", "frequencia", F.round(F.col("frequencia") * 100.0 / total, 2).alias("pct_registros"), "indice_medio", "pct_fatal")


def severity_by_region(analytics: DataFrame, regions: DataFrame) -> DataFrame:
    """Per macro-region of the accident's state; unknown states keep their own text."""
    dim = broadcast_if_small(regions.select("uf", F.col("regiao").alias("_regiao")))
    joined = analytics.join(dim, "uf", "left").withColumn("regiao", F.coalesce(F.col("_regiao"), F.col("uf")))
    return joined.groupBy("regiao").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("mortos").cast("bigint").alias("mortos"),
        mean2("indice_gravidade").alias("indice_medio"),
        pct_true("fatal").alias("pct_fatal"),
        F.count_distinct("uf").alias("ufs"),
    )


def frequency_table(trusted: DataFrame, columns: Sequence[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """Value frequencies of categorical columns with share, rank, cardinality and rare-value count."""
    pairs = unpivot_text(trusted, columns)
    counts = pairs.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    total = row_count(trusted)
    per_col = counts.groupBy("coluna").agg(
        F.count(F.lit(1)).alias("cardinalidade"), F.count_if(F.col("n") <= 5).alias("raros")
    )
    ranked = positions(counts, [F.col("n").desc(), F.col("valor").asc_nulls_first()], "rank", group_cols=["coluna"])
    return ranked.join(F.broadcast(per_col), "coluna").select(
        "coluna",
        "valor",
        "n",
        F.round(F.col("n") * 100.0 / total, 2).alias("pct"),
        F.col("rank").cast("int").alias("rank"),
        "cardinalidade",
        "raros",
    )


def place_counts(trusted: DataFrame) -> DataFrame:
    """Accident counts and shares by state, road and municipality."""
    pairs = unpivot_text(trusted, ["uf", "br", "municipio"], name="nivel")
    total = row_count(trusted)
    return pairs.groupBy("nivel", "valor").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "pct", F.round(F.col("n") * 100.0 / total, 2)
    )


def calendar_counts(trusted: DataFrame) -> DataFrame:
    """Counts by year, month, hour and weekday text, with calendar order."""
    hora = F.substring("horario", 1, 2).try_cast("int")
    weekday_pos = label_order(F.col("valor"), WEEKDAY_NAMES)
    items = F.array(
        F.struct(F.lit("ano").alias("nivel"), F.year("data").cast("string").alias("valor")),
        F.struct(F.lit("mes").alias("nivel"), F.month("data").cast("string").alias("valor")),
        F.struct(F.lit("hora").alias("nivel"), hora.cast("string").alias("valor")),
        F.struct(F.lit("dia_semana").alias("nivel"), F.col("dia_semana").alias("valor")),
    )
    counts = trusted.select(F.explode(items).alias("_p")).groupBy("_p.nivel", "_p.valor").agg(F.count(F.lit(1)).alias("n"))
    ordem = F.when(F.col("nivel") == "dia_semana", weekday_pos).otherwise(F.col("valor").try_cast("int"))
    return counts.select("nivel", "valor", ordem.cast("int").alias("ordem"), "n")


def data_quality_profile(trusted: DataFrame) -> DataFrame:
    """Per column: nulls, placeholder values and cardinality (null counted as a value), in one shuffle."""
    types = dict(trusted.dtypes)

    def as_text(c: str) -> Column:
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col.cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("n"), as_text(c).alias("v")) for c in trusted.columns])
    counts = (
        trusted.select(F.explode(pairs).alias("_p"))
        .groupBy(F.col("_p.n").alias("coluna"), F.col("_p.v").alias("valor"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = row_count(trusted)
    type_of = F.create_map(*[x for c in trusted.columns for x in (F.lit(c), F.lit(types[c]))])
    per_col = counts.groupBy("coluna").agg(
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
        F.coalesce(F.sum(F.when(F.col("valor") == NOT_INFORMED, F.col("n"))), F.lit(0)).alias("_ni"),
        F.count(F.lit(1)).alias("distintos"),
    )
    tipo = type_of[F.col("coluna")]
    return per_col.select(
        "coluna",
        tipo.alias("tipo"),
        F.col("nulos").cast("bigint").alias("nulos"),
        F.round(F.col("nulos") * 100.0 / total, 2).alias("pct_nulos"),
        F.when(tipo == "string", F.col("_ni")).otherwise(F.lit(0)).cast("bigint").alias("nao_informado"),
        "distintos",
        F.round(F.col("distintos") * 100.0 / total, 2).alias("pct_distintos"),
    )


def approx_distinct_profile(trusted: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HLL sketch estimate of distinct non-null values per column, and exact null counts.

    The sketches keep exact coupon lists while a column has few values, so
    small cardinalities come out exact; at lgK = 14 the relative standard
    error of large ones is about 0.8 %.
    """
    types = dict(trusted.dtypes)

    def sketch_input(c: str) -> Column:
        return F.col(c) if types[c] in ("string", "int", "bigint") else F.col(c).cast("string")

    aggs = []
    for c in trusted.columns:
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c), lg_config_k)).alias(f"d_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    row = trusted.agg(*aggs)
    items = F.array(
        *[F.struct(F.lit(c).alias("coluna"), F.col(f"d_{c}").cast("bigint").alias("distintos_aprox"), F.col(f"n_{c}").alias("nulos")) for c in trusted.columns]
    )
    return row.select(F.explode(items).alias("_r")).select("_r.*")


def crosstab_share(layers: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Outcome share within each condition value, for several layers, in one pass per layer.

    ``layers`` holds ``(name, frame, outcome column, condition columns)``.
    """
    out = None
    for name, df, outcome, conditions in layers:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in conditions])
        counts = (
            df.select(F.explode(pairs).alias("_p"), F.col(outcome).alias("classe"))
            .groupBy(F.lit(name).alias("camada"), F.col("_p.c").alias("condicao"), F.col("_p.v").alias("valor"), "classe")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        out = counts if out is None else out.unionByName(counts)
    w = Window.partitionBy("camada", "condicao", "valor")
    return out.withColumn("pct", F.round(F.col("n") * 100.0 / F.sum("n").over(w), 2))


def crosstab_pivot(shares: DataFrame, labels: Sequence[str] = SEVERITY_CLASSES) -> DataFrame:
    """One wide row per (condition, value): share of each class, 0 when absent."""
    names = ["baixa", "media", "alta", "critica"]
    aggs = [F.coalesce(F.sum(F.when(F.col("classe") == lab, F.col("pct"))), F.lit(0.0)).alias(nm) for lab, nm in zip(labels, names)]
    other = ~F.coalesce(F.col("classe").isin(list(labels)), F.lit(False))
    aggs.append(F.coalesce(F.sum(F.when(other, F.col("pct"))), F.lit(0.0)).alias("outras"))
    aggs.append(F.sum("n").alias("total"))
    return shares.groupBy("condicao", "valor").agg(*aggs)


def worst_class_order(pivot: DataFrame) -> DataFrame:
    """Condition values ranked by their share of the worst class (values with none kept, at 0)."""
    w = Window.partitionBy("condicao").orderBy(F.col("critica").desc(), F.col("valor").asc_nulls_first())
    return pivot.select(
        "condicao", "valor", F.col("critica").alias("pct_critica"), F.row_number().over(w).cast("int").alias("posicao")
    )


def publication_lag_profile(typed_with_batch: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines per published version and months between accident and publication."""
    dim = broadcast_if_small(
        batches.select("lote_id", F.col("ano_arquivo").alias("_ano_lote"), "versao", "publicado_em")
    )
    joined = typed_with_batch.select("lote_id", "data").join(dim, "lote_id", "left")
    lag = (
        (F.year("publicado_em") - F.year("data")) * 12 + F.month("publicado_em") - F.month("data")
    ).cast("int")
    return joined.groupBy("lote_id", lag.alias("atraso_meses")).agg(
        F.first("_ano_lote", ignorenulls=True).alias("ano_arquivo"),
        F.first("versao", ignorenulls=True).alias("versao"),
        F.count(F.lit(1)).alias("linhas"),
    ).select("lote_id", "ano_arquivo", "versao", "atraso_meses", "linhas")


def layer_structure(layers: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows, columns, missing expected columns and extra columns of each layer."""
    out = None
    for name, df, expected in layers:
        present = set(df.columns)
        missing = sorted(set(expected) - present)
        extras = sorted(present - set(expected))
        row = df.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("camada"),
            "linhas",
            F.lit(len(df.columns)).cast("int").alias("colunas"),
            F.array(*[F.lit(x) for x in missing]).cast("array<string>").alias("esperadas_ausentes"),
            F.array(*[F.lit(x) for x in extras]).cast("array<string>").alias("extras"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def road_cause_mix(analytics: DataFrame) -> DataFrame:
    """Grouped causes of each road with their share and place, the dominant one first."""
    cause = "causa_acidente_agrupada"
    counts = analytics.groupBy("br", cause).agg(F.count(F.lit(1)).alias("acidentes"))
    road = Window.partitionBy("br")
    return counts.select(
        "br",
        cause,
        "acidentes",
        (F.col("acidentes") * 100.0 / F.sum("acidentes").over(road)).alias("pct_acidentes"),
        F.row_number().over(road.orderBy(F.col("acidentes").desc(), F.col(cause).asc_nulls_first())).cast("int").alias("posicao"),
    )


def fatal_combinations(analytics: DataFrame, conditions: Sequence[str] = ANALYTICS_CONDITIONS, min_rows: int = 200) -> DataFrame:
    """Fatal share of every combination of two or three conditions that enough accidents share.

    Accidents are first counted per combination of all conditions, so the grouping
    sets run over that small table.  Conditions outside a combination are null.
    """
    fatal = [F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("deadly"), F.count("fatal").alias("known")]
    whole = analytics.groupBy(*conditions).agg(*fatal)
    sets = [[F.col(c) for c in some] for size in (2, 3) for some in combinations(conditions, size)]
    grouped = whole.groupingSets(sets, *[F.col(c) for c in conditions]).agg(
        F.sum("n").alias("acidentes"), F.sum("deadly").alias("fatais"), F.sum("known").alias("known")
    )
    overall = analytics.agg(F.try_divide(F.count_if("fatal") * 100.0, F.count("fatal"))).scalar()
    share = F.try_divide(F.col("fatais") * 100.0, F.col("known"))
    return grouped.where(F.col("acidentes") >= min_rows).select(
        *conditions,
        sum((F.col(c).isNotNull().cast("int") for c in conditions), F.lit(0)).alias("condicoes"),
        "acidentes",
        "fatais",
        share.alias("pct_fatal"),
        F.try_divide(share, overall).alias("razao"),
    )


def monthly_nowcast(typed_with_batch: DataFrame, batches: DataFrame) -> DataFrame:
    """Accidents of each month as published, and how many there will be once late reports are in.

    Chain ladder: from the months that have been waited for long enough, ``f(j)`` tells by how much
    the accidents known after ``j`` months grow within the next one; the factors that a month
    still has ahead are multiplied.
    """

    def month(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    published = batches.select("lote_id", "publicado_em")
    first = (
        typed_with_batch.where(F.col("id").isNotNull() & (F.year("data") == F.col("ano_arquivo")))
        .select("lote_id", "ano_arquivo", "id", "data")
        .join(published, "lote_id")
        .groupBy("ano_arquivo", "id")
        .agg(F.min(F.struct("publicado_em", "data")).alias("first"))
    )
    latest = batches.groupBy("ano_arquivo").agg(F.max(month("publicado_em")).alias("latest"))
    known = (
        first.groupBy("ano_arquivo", month("first.data").alias("month"), month("first.publicado_em").alias("seen"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(latest, "ano_arquivo", "left")
        .withColumn("waited", F.greatest(F.lit(0), F.col("latest") - F.col("month")))
        .withColumn("lag", F.greatest(F.lit(0), F.least("waited", F.col("seen") - F.col("month"))))
    )
    growth = (
        known.where("waited > 0")
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("waited") - 1)))
        .groupBy("j")
        .agg(F.sum(F.when(F.col("lag") <= F.col("j"), F.col("n"))).alias("before"), F.sum(F.when(F.col("lag") <= F.col("j") + 1, F.col("n"))).alias("after"))
        .withColumn("f", F.coalesce(F.col("after") / F.col("before"), F.lit(1.0)))
    )
    # One row per month of delay.
    ahead = growth.select(F.col("j").alias("waited"), F.product("f").over(Window.orderBy(F.col("j").desc())).alias("fator"))
    return (
        known.groupBy("ano_arquivo", "month", "waited")
        .agg(F.sum("n").alias("publicados"))
        .join(ahead, "waited", "left")
        .withColumn("fator", F.coalesce("fator", F.lit(1.0)))
        .select(
            "ano_arquivo",
            (F.col("month") - F.col("ano_arquivo") * 12).cast("int").alias("mes"),
            F.col("waited").cast("int").alias("atraso_maximo"),
            "publicados",
            "fator",
            (F.col("publicados") * F.col("fator")).alias("estimados"),
        )
    )
