"""Accidents measured against the traffic that met them.

Road sections are given as kilometre ranges.  They are cut into single kilometres, and
accidents are counted per kilometre first, so placing them is an ordinary join whose
size depends on the length of the road network, however many accidents there are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.measures import label_order
from roadrisk.schema import NOT_INFORMED, SHIFTS

HOURS = 24
MILLION = 1_000_000.0


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)


def per_section(accidents: DataFrame, sections: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``(secao_id, *keys, acidentes, mortos, ig_total)``: accidents in every section that covers their kilometre."""
    cells = (
        accidents.where(F.col("km").isNotNull() & ~F.isnan("km"))
        .groupBy("uf", "br", F.floor("km").alias("km_cell"), *keys)
        .agg(F.count(F.lit(1)).alias("acidentes"), F.sum("mortos").alias("mortos"), F.sum("indice_gravidade").alias("ig_total"))
    )
    kilometres = sections.where("km_fim > km_inicio").select(
        "secao_id", "uf", "br", F.explode(F.sequence(F.col("km_inicio").cast("bigint"), F.col("km_fim") - 1)).alias("km_cell")
    )
    return cells.join(kilometres, ["uf", "br", "km_cell"]).groupBy("secao_id", *keys).agg(*map(_total, ("acidentes", "mortos", "ig_total")))


def complete_counts(counts: DataFrame) -> DataFrame:
    """Counted days without a missing or negative hour."""
    hours = F.col("veiculos_hora")
    return counts.where((F.size(hours) == HOURS) & F.forall(hours, lambda v: v.isNotNull() & (v >= 0)))


def covered_days(accidents: DataFrame) -> DataFrame:
    """``(fim_de_semana, dias)``: working and weekend days in the calendar years of the yearly files."""
    years = accidents.select(F.col("ano_arquivo").alias("y")).distinct()
    day = F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)))).alias("dia")
    return years.select(day).groupBy(_weekend("dia").alias("fim_de_semana")).agg(F.count(F.lit(1)).alias("dias"))


def _weekend(day: str) -> Column:
    return F.weekday(day) >= 5


def _length() -> Column:
    return F.greatest(F.col("km_fim") - F.col("km_inicio"), F.lit(0))


def _rate(part: str) -> Column:
    return F.when(F.col("veiculo_km") > 0, F.col(part) * MILLION / F.col("veiculo_km"))


def exposure_rates(accidents: DataFrame, sections: DataFrame, counts: DataFrame) -> DataFrame:
    """Accidents, deaths and severity of each section per million vehicle-kilometres.

    Traffic is the mean of the section's complete counts, taken over all days of the years
    that the accidents come from.  Rates are null where no traffic is known.
    """
    passed = F.aggregate("veiculos_hora", F.lit(0).cast("bigint"), lambda total, v: total + v)
    traffic = complete_counts(counts).groupBy("secao_id").agg(F.avg(passed).alias("vmd"))
    days = covered_days(accidents).agg(F.coalesce(F.sum("dias"), F.lit(0))).scalar()
    return (
        sections.select("secao_id", "uf", "br", "km_inicio", "km_fim", _length().alias("extensao_km"))
        .join(traffic, "secao_id", "left")
        .join(per_section(accidents, sections), "secao_id", "left")
        .fillna(0, ["acidentes", "mortos", "ig_total"])
        .withColumn("veiculo_km", F.col("vmd") * F.col("extensao_km") * days)
        .select(
            *("secao_id", "uf", "br", "km_inicio", "km_fim", "extensao_km", "vmd", "veiculo_km", "acidentes", "mortos", "ig_total"),
            _rate("acidentes").alias("taxa_acidentes"),
            _rate("mortos").alias("taxa_mortos"),
            _rate("ig_total").alias("taxa_ig"),
        )
    )


def exposure_by_hour(accidents: DataFrame, sections: DataFrame, counts: DataFrame) -> DataFrame:
    """Accidents and deaths per million vehicle-kilometres by hour, on working days and weekends.

    A section takes part on the kind of day for which it has a complete count.
    """
    kind = ["secao_id", "fim_de_semana"]
    means = F.array(*[F.avg(F.col("veiculos_hora")[h]) for h in range(HOURS)]).alias("medias")
    counted = complete_counts(counts).groupBy("secao_id", _weekend("data").alias("fim_de_semana")).agg(means)
    known = counted.join(sections.select("secao_id", _length().alias("km")), "secao_id")
    by_hour = ["fim_de_semana", "hora"]
    driven = (
        known.join(covered_days(accidents), "fim_de_semana")
        .select("fim_de_semana", "km", "dias", F.posexplode("medias").alias("hora", "media"))
        .groupBy(*by_hour)
        .agg(F.sum(F.col("media") * F.col("km") * F.col("dias")).alias("veiculo_km"))
    )
    met = per_section(accidents, sections, ("fim_de_semana", "hora")).join(known.select(*kind), kind, "left_semi")
    slots = accidents.sparkSession.range(2 * HOURS).select(
        (F.col("id") >= HOURS).alias("fim_de_semana"), (F.col("id") % HOURS).cast("int").alias("hora")
    )
    return (
        slots.join(driven, by_hour, "left")
        .join(met.groupBy(*by_hour).agg(_total("acidentes"), _total("mortos")), by_hour, "left")
        .fillna(0, ["veiculo_km", "acidentes", "mortos"])
        .select(*by_hour, "veiculo_km", "acidentes", "mortos", _rate("acidentes").alias("taxa_acidentes"), _rate("mortos").alias("taxa_mortos"))
    )


def excess_accidents(rates: DataFrame, sections: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Sections ranked by the accidents that traffic, length and speed limit don't explain, and the fitted numbers.

    A Poisson regression gives the expected accidents.  The observed ones are drawn towards
    them (empirical Bayes), the more so the less the sections differ beyond chance.  ``rates``
    is read several times and should be a written table.
    """
    used = rates.where("veiculo_km > 0").join(sections.select("secao_id", "velocidade_maxima"), "secao_id")
    inputs = used.withColumns({"log_vmd": F.log("vmd"), "log_km": F.log("extensao_km"), "y": F.col("acidentes").cast("double")})
    numbers = {"a": 0.0, "b": 0.0, "c": 0.0, "k": 0.0}
    if inputs.where("y > 0").isEmpty():
        expected = inputs.withColumn("esperado", F.lit(0.0))
    else:
        features = VectorAssembler(inputCols=["log_vmd", "velocidade_maxima"], outputCol="features").transform(inputs)
        model = GeneralizedLinearRegression(
            family="poisson", link="log", labelCol="y", offsetCol="log_km", predictionCol="esperado", maxIter=100, tol=1e-12
        ).fit(features)
        expected = model.transform(features)
        spread = F.sum(F.pow(F.col("y") - F.col("esperado"), 2) - F.col("esperado")) / F.sum(F.pow("esperado", F.lit(2)))
        numbers = dict(zip("abc", [model.intercept, *map(float, model.coefficients)])) | {"k": max(0.0, expected.agg(spread).first()[0])}
    weight = 1 / (1 + numbers["k"] * F.col("esperado"))
    adjusted = expected.withColumn("ajustado", weight * F.col("esperado") + (1 - weight) * F.col("acidentes"))
    excess = adjusted.withColumn("excesso", F.col("ajustado") - F.col("esperado"))
    # One row per section, bounded by the road network.
    place = F.row_number().over(Window.orderBy(F.col("excesso").desc(), "secao_id")).alias("posicao")
    return excess.select("secao_id", "uf", "br", "km_inicio", "km_fim", "vmd", "acidentes", "esperado", "ajustado", "excesso", place), numbers


def patrol_plan(accidents: DataFrame, sections: DataFrame, places: int = 10) -> DataFrame:
    """For each police district, the sections, shifts and kinds of day with the most severity per day of the week."""
    slot = ("delegacia", "turno", "fim_de_semana")
    known = accidents.where(F.col("data").isNotNull() & F.col("hora").isNotNull() & (F.col("delegacia") != NOT_INFORMED))
    load = F.col("ig_total") / F.when(F.col("fim_de_semana"), 2).otherwise(5)
    slots = per_section(known, sections, slot).withColumn("carga", load)
    order = [F.col("carga").desc(), F.col("acidentes").desc(), "secao_id", label_order(F.col("turno"), SHIFTS), "fim_de_semana"]
    ranked = slots.withColumn("posicao", F.row_number().over(Window.partitionBy("delegacia").orderBy(*order)))
    return (
        ranked.where(F.col("posicao") <= places)
        .join(sections, "secao_id")
        .select("delegacia", "posicao", "secao_id", "uf", "br", "km_inicio", "km_fim", "turno", "fim_de_semana", "acidentes", "mortos", "ig_total", "carga")
    )
