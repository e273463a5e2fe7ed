"""Road-segment and road roll-ups, rankings and intervention rules.

Every roll-up is a ``groupBy`` with partial (map-side) aggregation, so a hot
road or segment holding a large share of the accidents is pre-summed inside
each input partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.measures import mean2, pct_true
from roadrisk.operators.ordered import linear_quantiles, running_totals, top_k
from roadrisk.schema import NOT_INFORMED

SEGMENT_KEY = ["trecho", "uf", "br", "km_faixa"]


def segment_rollup(analytics: DataFrame) -> DataFrame:
    """One row per segment key: volume, victims and severity statistics."""
    return analytics.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("qtd_acidentes"),
        F.sum("mortos").cast("bigint").alias("mortos"),
        F.sum("feridos_graves").cast("bigint").alias("feridos_graves"),
        F.sum("feridos_leves").cast("bigint").alias("feridos_leves"),
        mean2("indice_gravidade").alias("indice_gravidade_medio"),
        F.max("indice_gravidade").alias("indice_gravidade_maximo"),
        F.sum("indice_gravidade").cast("bigint").alias("indice_gravidade_total"),
        F.count_if(F.col("fatal")).alias("qtd_acidentes_fatais"),
        pct_true("fatal").alias("pct_acidentes_fatais"),
    )


def sums_by_category(analytics: DataFrame, categories: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Sums (``name``) and non-null counts (``name_n``) of ``values`` for each segment and combination of categories.

    The accidents are only summed as numbers, which Spark does in hash maps before the shuffle; what
    is left is bounded by the road network and the categories.  :func:`usual` and :func:`share_of` read it.
    """
    sums = [a for name, value in values.items() for a in (F.sum(value).alias(name), F.count(value).alias(f"{name}_n"))]
    groups = (
        analytics.where(F.col("trecho").isNotNull())
        .groupBy("trecho", "uf", "br", *categories)
        .agg(F.count(F.lit(1)).alias("acidentes"), *sums)
        .repartition("trecho")
    )
    return groups.withColumns({f"{c}_n": F.sum("acidentes").over(Window.partitionBy("trecho", c)) for c in categories})


def usual(category: str) -> Column:
    """Most frequent non-null value of a segment, ties to the smallest (see :func:`sums_by_category`)."""
    ranked = F.struct((-F.col(f"{category}_n")).alias("n"), F.col(category).alias("value"))
    return F.min(F.when(F.col(category).isNotNull(), ranked))["value"]


def share_of(name: str, digits: int, scale: float = 100.0) -> Column:
    """``scale`` times the mean of the non-null values (see :func:`sums_by_category`)."""
    return F.round(F.try_divide(F.sum(name) * scale, F.sum(f"{name}_n")), digits)


def segment_profile(analytics: DataFrame) -> DataFrame:
    """Per segment: volume, deaths, severity, context shares, usual carriageway and cause."""
    marks = {"pct_fatal": F.col("fatal"), "pct_not": F.col("periodo_noturno"), "pct_urb": F.col("uso_solo") == "Sim"}
    flags = {"curva": "tem_curva", "decl": "tem_declive"}
    marks |= {name: F.col(flag) for name, flag in flags.items() if flag in analytics.columns}
    values = {"mortos": F.col("mortos"), "ig_total": F.col("indice_gravidade"), **{name: mark.cast("int") for name, mark in marks.items()}}
    sums = sums_by_category(analytics, ["tipo_pista", "causa_acidente_agrupada"], values)
    return sums.groupBy("trecho").agg(
        F.min("uf").alias("uf"),
        F.min("br").alias("br"),
        F.sum("acidentes").alias("acidentes"),
        F.sum("mortos").alias("mortos"),
        F.sum("ig_total").alias("ig_total"),
        *[(share_of(name, 0) if name in marks else F.lit(0.0)).alias(name) for name in ("pct_fatal", "pct_not", "pct_urb", *flags)],
        usual("tipo_pista").alias("pista"),
        usual("causa_acidente_agrupada").alias("causa"),
    )


def road_profile(analytics: DataFrame) -> DataFrame:
    """Per federal road: volume, deaths, total severity and context shares, ranked by load.

    The ranking window runs over the aggregated road table, one row per road,
    whose size is bounded by the road network rather than by the data volume.
    """
    prof = analytics.groupBy("br").agg(
        F.count(F.lit(1)).alias("acidentes"),
        F.sum("mortos").cast("bigint").alias("mortos"),
        F.sum("indice_gravidade").cast("bigint").alias("ig_total"),
        pct_true("fatal", 1).alias("pct_fatal"),
        pct_true("periodo_noturno", 0).alias("pct_noturno"),
        pct_true(F.col("tipo_pista") == "Simples", 0).alias("pct_simples"),
        pct_true(F.col("uso_solo") == "Sim", 0).alias("pct_urbano"),
    )
    w = Window.orderBy(F.col("ig_total").desc_nulls_last(), F.col("br").asc_nulls_first())
    return prof.withColumn("posicao", F.row_number().over(w).cast("int"))


def hotspot_segments(profile: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` segments with the highest total severity, ties by segment key."""
    order = [F.col("ig_total").desc_nulls_last(), F.col("trecho").asc()]
    return top_k(profile, order, k).select(
        "posicao", "trecho", "uf", "br", "acidentes", "mortos", "ig_total", "pct_fatal", "pista", "causa"
    )


def lethal_order() -> list[Column]:
    return [
        F.col("pct_fatal").desc_nulls_last(),
        F.col("mortos").desc_nulls_last(),
        F.col("ig_total").desc_nulls_last(),
        F.col("trecho").asc(),
    ]


def most_lethal_segments(profile: DataFrame, k: int = 15, min_accidents: int = 5) -> DataFrame:
    """The ``k`` most lethal segments among those with at least ``min_accidents``."""
    eligible = profile.where(F.col("acidentes") >= min_accidents)
    return top_k(eligible, lethal_order(), k).select(
        "posicao", "trecho", "uf", "br", "acidentes", "mortos", "ig_total", "pct_fatal", "pista", "causa"
    )


def top_roads_by_load(roads: DataFrame, k: int = 12) -> DataFrame:
    """Roads ranked 1..k by total severity."""
    return roads.where(F.col("posicao") <= k).select(
        "posicao", "br", "acidentes", "mortos", "ig_total", "pct_fatal", "pct_simples", "pct_noturno"
    )


def top_roads_by_lethality(roads: DataFrame, k: int = 8, min_accidents: int = 1000) -> DataFrame:
    """The ``k`` roads with the highest fatal share among roads with enough accidents."""
    eligible = roads.where(F.col("acidentes") >= min_accidents).drop("posicao")
    order = [F.col("pct_fatal").desc_nulls_last(), F.col("br").asc_nulls_first()]
    return top_k(eligible, order, k).select("posicao", "br", "acidentes", "mortos", "pct_fatal", "pct_simples", "pct_noturno")


def road_volume_lethality(roads: DataFrame) -> DataFrame:
    """Each road against the median road on volume and on fatal share."""
    med_n = linear_quantiles(roads, "acidentes", [0.5]).select(F.col("valor").alias("mediana_acidentes"))
    med_f = linear_quantiles(roads, "pct_fatal", [0.5]).select(F.col("valor").alias("mediana_pct_fatal"))
    out = roads.withColumns(
        {"mediana_acidentes": med_n.scalar(), "mediana_pct_fatal": med_f.scalar()}
    )
    volume = F.when(F.col("acidentes") > F.col("mediana_acidentes"), "alto volume").otherwise("baixo volume")
    lethal = F.when(F.col("pct_fatal") > F.col("mediana_pct_fatal"), "alta letalidade").otherwise("baixa letalidade")
    return out.select(
        "br",
        "acidentes",
        "pct_fatal",
        "mortos",
        "mediana_acidentes",
        "mediana_pct_fatal",
        F.concat_ws(" / ", volume, lethal).alias("quadrante"),
    )


# Intervention texts, in rule order.
DUPLICATION = "Duplicação + barreira central"
LIGHTING = "Iluminação"
GEOMETRY = "Geometria/sinalização + redutores"
SPEED = "Radar + faixa de ultrapassagem"
ALCOHOL = "Blitz de alcoolemia"
CROSSING = "Passarela/travessia iluminada"
URBAN = "Gestão de tráfego urbano"
DRAINAGE = "Drenagem + recuperação de pavimento"
FALLBACK = "Fiscalização + campanha educativa"

# Rule thresholds (percent).
FATAL_SINGLE_LIMIT = 8.0
NIGHT_LIMIT = 45.0
CURVE_LIMIT = 40.0
URBAN_LIMIT = 60.0


def _contains_any(c: Column, words: list[str]) -> Column:
    out = None
    for w in words:
        cond = c.contains(w)
        out = cond if out is None else (out | cond)
    return out


def intervention_text(profile_cols: DataFrame | None = None) -> Column:
    """Suggested interventions from the segment profile columns, as one text.

    Pure column logic: an array of conditional texts, nulls dropped, duplicates
    removed in order, joined by ``"; "``.  A null share fails its test.
    """
    c = F.lower(F.coalesce(F.col("causa"), F.lit("")))

    def pct(name: str, limit: float) -> Column:
        return F.coalesce(F.col(name) >= limit, F.lit(False))

    pedestrian = c.contains("pedestre")
    rules = [
        F.when((F.col("pista") == "Simples") & (pct("pct_fatal", FATAL_SINGLE_LIMIT) | _contains_any(c, ["contramão", "ultrapassagem"])), F.lit(DUPLICATION)),
        F.when(pct("pct_not", NIGHT_LIMIT) | pedestrian, F.lit(LIGHTING)),
        F.when(pct("curva", CURVE_LIMIT) | pct("decl", CURVE_LIMIT), F.lit(GEOMETRY)),
        F.when(_contains_any(c, ["velocidade", "ultrapassagem"]), F.lit(SPEED)),
        F.when(_contains_any(c, ["álcool", "alcool"]), F.lit(ALCOHOL)),
        F.when(pedestrian, F.lit(CROSSING)).when(pct("pct_urb", URBAN_LIMIT), F.lit(URBAN)),
        F.when(_contains_any(c, ["água", "agua", "chuva", "pavimento", "pista escorreg"]), F.lit(DRAINAGE)),
    ]
    chosen = F.array_distinct(F.array_compact(F.array(*rules)))
    return F.when(F.size(chosen) == 0, F.lit(FALLBACK)).otherwise(F.array_join(chosen, "; "))


def segment_interventions(profile: DataFrame) -> DataFrame:
    """Interventions suggested for every profiled segment."""
    return profile.select("trecho", intervention_text().alias("intervencao"))


def priority_list(profile: DataFrame, k_hot: int = 15, k_lethal: int = 15, min_accidents: int = 5) -> DataFrame:
    """Hotspots and most lethal segments with interventions, tagged by list."""
    with_text = profile.withColumn("intervencao", intervention_text())
    hot = top_k(with_text, [F.col("ig_total").desc_nulls_last(), F.col("trecho").asc()], k_hot).drop("posicao")
    lethal = top_k(with_text.where(F.col("acidentes") >= min_accidents), lethal_order(), k_lethal).drop("posicao")
    cols = ["trecho", "uf", "br", "acidentes", "mortos", "ig_total", "pct_fatal", "pct_not", "pct_urb", "curva", "decl", "pista", "causa", "intervencao"]
    return hot.select(*cols).withColumn("tipo", F.lit("hotspot")).unionByName(
        lethal.select(*cols).withColumn("tipo", F.lit("letal")), allowMissingColumns=True
    )


def segment_trend(analytics: DataFrame) -> DataFrame:
    """Accidents, deaths and total severity of each segment against the year before.

    A segment has a row for every year whose predecessor is in the data, if it has
    accidents in either; nulls and a year without accidents count as 0.
    """
    seg = analytics.where(F.col("trecho").isNotNull())
    years = seg.agg(F.collect_set("ano_arquivo")).scalar()
    per_year = seg.groupBy(*SEGMENT_KEY, "ano_arquivo").agg(
        F.count(F.lit(1)).alias("acidentes"), F.sum("mortos").alias("mortos"), F.sum("indice_gravidade").alias("ig")
    )
    names = {"acidentes": ("acidentes_anterior", "acidentes"), "mortos": ("mortos_anterior", "mortos"), "ig": ("ig_anterior", "ig_total")}
    sums = []
    for source, (before, now) in names.items():
        for name, shift in ((before, 1), (now, 0)):
            sums.append(F.coalesce(F.sum(F.when(F.col("shift") == shift, F.col(source))), F.lit(0)).cast("bigint").alias(name))
    compared = (
        per_year.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("ano", (F.col("ano_arquivo") + F.col("shift")).cast("int"))
        .where(F.array_contains(years, F.col("ano")) & F.array_contains(years, F.col("ano") - 1))
        .groupBy(*SEGMENT_KEY, "ano")
        .agg(*sums)
    )
    change = F.col("ig_total") - F.col("ig_anterior")
    return compared.select(
        *SEGMENT_KEY,
        "ano",
        "acidentes_anterior",
        "acidentes",
        (F.col("acidentes") - F.col("acidentes_anterior")).alias("variacao_acidentes"),
        "mortos_anterior",
        "mortos",
        (F.col("mortos") - F.col("mortos_anterior")).alias("variacao_mortos"),
        "ig_anterior",
        "ig_total",
        change.alias("variacao_ig"),
        F.when(change > 0, "crescente").when(change < 0, "decrescente").otherwise("estável").alias("tendencia"),
    )


def critical_stretches(segments: DataFrame, share: float = 0.10) -> DataFrame:
    """Neighbouring segments among the worst ``share`` by total severity, joined into stretches.

    Segments of an unknown state or road count towards the share but join no stretch.
    """
    order = [F.col("indice_gravidade_total").desc_nulls_last(), F.col("trecho").asc()]
    placed = running_totals(segments.where(F.col("trecho").isNotNull()), order, {"pos": F.lit(1)})
    critical = placed.where(
        (F.col("pos_upto") <= F.greatest(F.lit(1), F.floor(F.col("pos_total") * share)))
        & (F.col("uf") != NOT_INFORMED)
        & (F.col("br") != NOT_INFORMED)
    )
    along = Window.partitionBy("uf", "br").orderBy("km_faixa")
    stretches = (
        critical.withColumn("run", F.col("km_faixa") - F.row_number().over(along))
        .groupBy("uf", "br", "run")
        .agg(
            F.min("km_faixa").alias("km_inicio"),
            F.max("km_faixa").alias("km_fim"),
            F.count(F.lit(1)).alias("trechos"),
            F.sum("qtd_acidentes").cast("bigint").alias("acidentes"),
            F.coalesce(F.sum("mortos"), F.lit(0)).cast("bigint").alias("mortos"),
            F.coalesce(F.sum("indice_gravidade_total"), F.lit(0)).cast("bigint").alias("ig_total"),
        )
        .drop("run")
    )
    # One row per stretch, bounded by the road network.
    rank = Window.orderBy(F.col("ig_total").desc(), "uf", "br", "km_inicio")
    return stretches.withColumn("posicao", F.row_number().over(rank).cast("int"))


def priority_backtest(analytics: DataFrame, k: int = 15, min_accidents: int = 5, share: float = 0.10) -> DataFrame:
    """How much of the next year's deaths and severity the segments chosen on one year's accidents hold.

    Segments are chosen as hotspots, as most lethal, and as the worst ``share`` by total
    severity.  Every year that is followed by another one has a row per choice, also if no
    segment qualifies.  The rankings run over one row per segment and year, which the road
    network bounds.
    """
    per_year = (
        analytics.where(F.col("trecho").isNotNull())
        .groupBy(F.col("ano_arquivo").alias("ano"), "trecho")
        .agg(
            F.count(F.lit(1)).alias("acidentes"),
            F.sum("mortos").alias("mortos"),
            F.sum("indice_gravidade").alias("ig_total"),
            pct_true("fatal", 0).alias("pct_fatal"),
        )
    )
    worst = Window.partitionBy("ano").orderBy(F.col("ig_total").desc_nulls_last(), "trecho")
    ranked = per_year.withColumns({"place": F.row_number().over(worst), "segments": F.count(F.lit(1)).over(Window.partitionBy("ano"))})
    lethal = per_year.where(F.col("acidentes") >= min_accidents).withColumn(
        "place", F.row_number().over(Window.partitionBy("ano").orderBy(*lethal_order()))
    )
    choices = {
        "hotspot": ranked.where(F.col("place") <= k),
        "letal": lethal.where(F.col("place") <= k),
        "decil": ranked.where(F.col("place") <= F.greatest(F.lit(1), F.floor(F.col("segments") * share))),
    }
    chosen = None
    for name, rows in choices.items():
        rows = rows.select(F.lit(name).alias("tipo"), "ano", "trecho")
        chosen = rows if chosen is None else chosen.union(rows)

    sums = per_year.select("ano", "trecho", F.coalesce("mortos", F.lit(0)).alias("mortos"), F.coalesce("ig_total", F.lit(0)).alias("ig"))
    totals = sums.groupBy("ano").agg(F.sum("mortos").alias("mortos_ano"), F.sum("ig").alias("ig_ano"))
    later = [(F.col("ano") - 1).alias("ano")]
    following = sums.select(*later, "trecho", F.col("mortos").alias("mortos_seguinte"), F.col("ig").alias("ig_seguinte"))
    again = chosen.select("tipo", *later, "trecho", F.lit(1).alias("again"))
    held = (
        chosen.join(sums, ["ano", "trecho"])
        .join(following, ["ano", "trecho"], "left")
        .join(again, ["tipo", "ano", "trecho"], "left")
        .groupBy("ano", "tipo")
        .agg(
            F.count(F.lit(1)).alias("trechos"),
            F.count("again").alias("repetidos"),
            *[F.sum(c).alias(c) for c in ("mortos", "mortos_seguinte", "ig", "ig_seguinte")],
        )
    )
    next_totals = totals.select(*later, F.col("mortos_ano").alias("mortos_depois"), F.col("ig_ano").alias("ig_depois"))
    rows = totals.join(next_totals, "ano").withColumn("tipo", F.explode(F.array(*map(F.lit, choices)))).join(held, ["ano", "tipo"], "left")

    def percent(part: str, whole: str) -> Column:
        return F.try_divide(F.coalesce(part, F.lit(0)) * F.lit(100.0), F.col(whole))

    return rows.select(
        F.col("ano").cast("int").alias("ano_base"),
        "tipo",
        F.coalesce("trechos", F.lit(0)).alias("trechos"),
        F.coalesce("repetidos", F.lit(0)).alias("repetidos"),
        percent("mortos", "mortos_ano").alias("pct_mortos_base"),
        percent("mortos_seguinte", "mortos_depois").alias("pct_mortos_seguinte"),
        percent("ig", "ig_ano").alias("pct_ig_base"),
        percent("ig_seguinte", "ig_depois").alias("pct_ig_seguinte"),
    )


def secondary_accidents(trusted: DataFrame, seconds: int = 7200, metres: int = 2000) -> DataFrame:
    """Accidents that followed another one within ``seconds`` and ``metres`` on the same road.

    A band join: time and distance are cut into cells as long as the band is wide, so whatever an
    accident can follow lies in its own cell or a neighbouring one.  Repeated and corrected rows
    of an accident never follow each other.
    """
    part = [F.split_part("horario", F.lit(":"), F.lit(i)).cast("int") for i in (1, 2, 3)]
    places = (
        trusted.where((F.col("uf") != NOT_INFORMED) & (F.col("br") != NOT_INFORMED) & F.col("id").isNotNull())
        .select(
            "uf",
            "br",
            "id",
            (F.unix_date("data").cast("bigint") * 86400 + part[0] * 3600 + part[1] * 60 + part[2]).alias("at"),
            F.round(F.col("km").try_cast("decimal(38,9)") * 1000).cast("decimal(35,0)").alias("m"),
        )
        .where(F.col("at").isNotNull() & F.col("m").isNotNull())
        .distinct()
        .withColumns({"t_cell": F.floor(F.col("at") / seconds), "m_cell": F.floor(F.col("m") / metres)})
    )
    earlier = places.select("uf", "br", "t_cell", "m_cell", F.col("id").alias("other"), F.col("at").alias("other_at"), F.col("m").alias("other_m"))
    near = places.withColumn("t_cell", F.explode(F.array(F.col("t_cell") - 1, F.col("t_cell")))).withColumn(
        "m_cell", F.explode(F.array(F.col("m_cell") - 1, F.col("m_cell"), F.col("m_cell") + 1))
    )
    gap = F.col("at") - F.col("other_at")
    return (
        near.join(earlier, ["uf", "br", "t_cell", "m_cell"])
        .where((F.col("id") != F.col("other")) & (gap > 0) & (gap <= seconds) & (F.abs(F.col("m") - F.col("other_m")) <= metres))
        .groupBy("uf", "br", "id")
        .agg(F.countDistinct("other").alias("anteriores"), F.min(gap).alias("intervalo_s"))
    )


def priority_robustness(analytics: DataFrame, places: int = 15) -> DataFrame:
    """The hotspot list by total severity, by deaths, by victims, and without each segment's worst accident.

    Rows of a segment that share an id are one accident; rows without an id are one each.
    """
    known = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("mortos", "feridos_graves", "feridos_leves", "indice_gravidade")}
    accidents = (
        analytics.where(F.col("trecho").isNotNull())
        .groupBy("trecho", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(known["indice_gravidade"]).alias("ig"),
            F.max(known["indice_gravidade"]).alias("one"),
            F.sum(known["mortos"]).alias("dead"),
            F.sum(known["mortos"] + known["feridos_graves"] + known["feridos_leves"]).alias("victims"),
        )
    )
    worst = F.max(F.when(F.col("id").isNull(), F.col("one")).otherwise(F.col("ig")))
    sums = accidents.groupBy("trecho").agg(
        F.sum("rows").alias("acidentes"),
        F.sum("ig").alias("base"),
        F.sum("dead").alias("mortos"),
        F.sum("victims").alias("vitimas"),
        (F.sum("ig") - worst).alias("sem_pior"),
    )
    # One row per segment and scenario, bounded by the road network.
    order = Window.partitionBy("cenario").orderBy(F.col("pontos").desc(), "trecho")
    ranked = sums.unpivot(["trecho", "acidentes"], ["base", "mortos", "vitimas", "sem_pior"], "cenario", "pontos").withColumn(
        "posicao", F.row_number().over(order)
    )
    in_base = ranked.where("cenario = 'base'").select("trecho", F.col("posicao").alias("posicao_base"))
    return (
        ranked.where(F.col("posicao") <= places)
        .join(in_base, "trecho")
        .select("cenario", "posicao", "trecho", "pontos", "posicao_base", "acidentes")
    )
