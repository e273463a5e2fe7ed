"""The accident reports against plain pandas over whole small tables, one of them with nulls and repeated rows."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from roadrisk.plans import analysis, etl, priority
from roadrisk.plans.data import accident_data

CLASSES = ["Baixa", "Média", "Alta", "Crítica"]
SHIFTS = ["Madrugada", "Manhã", "Tarde", "Noite"]


class Layers:
    def __init__(self, spark, folder):
        data = accident_data(spark, folder)
        self.spark, self.folder = spark, folder
        self.trusted = pd.DataFrame([r.asDict() for r in data.trusted.collect()], dtype=object)
        self.analytics = pd.DataFrame([r.asDict() for r in data.analytics.collect()], dtype=object)
        self.segments = pd.DataFrame([r.asDict() for r in data.segments.collect()], dtype=object)
        self.segments = self.segments[self.segments["trecho"].notna()]

    def rows(self, report) -> list:
        return report(self.spark, self.folder).collect()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def layers(request, spark, data_root) -> Layers:
    return Layers(spark, f"{data_root}/{request.param}")


def known(values) -> list[float]:
    return [float(v) for v in values if v is not None and v == v]


def close(got: float | None, exact: float | None, digits: int = 2) -> bool:
    """Whether ``got`` is ``exact`` rounded to ``digits``, halves either way."""
    if exact is None:
        return got is None
    return got is not None and abs(got - exact) <= 0.5 * 10**-digits + 1e-9


def mean(values) -> float | None:
    values = known(values)
    return sum(values) / len(values) if values else None


def percent(flags) -> float | None:
    share = mean(flags)
    return None if share is None else 100 * share


def groups(frame: pd.DataFrame, column: str) -> dict:
    """Rows by value, with ``None`` as a value of its own."""
    keys = [None if v is None or v != v else v for v in frame[column]]
    return {key: frame[[k == key for k in keys]] for key in set(keys)}


def test_features_of_every_accident(layers):
    counts = layers.trusted["causa_acidente"].value_counts()
    rare = set(counts[counts / len(layers.trusted) < 0.005].index)
    assert {r.causa_acidente for r in layers.rows(etl.rare_cause_list)} == rare
    for row in layers.analytics.to_dict("records"):
        hour = int(row["horario"][:2]) if row["horario"] else None
        assert row["hora"] == hour and row["turno"] == ("Noite" if hour is None else SHIFTS[hour // 6])
        day = row["data"]
        assert (row["mes"], row["trimestre"]) == ((day.month, (day.month + 2) // 3) if day else (None, None))
        assert (row["dia_da_semana"], row["fim_de_semana"]) == ((day.isoweekday(), day.isoweekday() > 5) if day else (None, None))
        parts = [row["mortos"], row["feridos_graves"], row["feridos_leves"]]
        index = None if None in parts else 12 * parts[0] + 6 * parts[1] + 2 * parts[2]
        assert row["indice_gravidade"] == index
        assert row["classe_gravidade"] == ("Crítica" if index is None else CLASSES[sum(index > top for top in (2, 8, 20))])
        assert row["km_faixa"] == (None if row["km"] is None else math.floor(row["km"]))
        assert row["causa_acidente_agrupada"] == ("Outros" if row["causa_acidente"] in rare else row["causa_acidente"])


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (analysis.severity_by_hour, "hora"),
        (analysis.severity_by_shift, "turno"),
        (analysis.severity_by_month, "mes"),
        (analysis.severity_by_weekday, "dia_da_semana"),
        (analysis.severity_weekday_vs_weekend, "fim_de_semana"),
        (analysis.severity_class_profile, "classe_gravidade"),
    ],
)
def test_severity_by_a_column(layers, report, column):
    got = {getattr(r, column): r for r in layers.rows(report)}
    want = groups(layers.analytics, column)
    # Accidents at an unknown time may be left out; every known value is reported.
    assert set(got) - {None} == set(want) - {None}
    for key, row in got.items():
        part = want[key]
        assert row.n == len(part) and close(row.indice_medio, mean(part["indice_gravidade"])) and close(row.pct_fatal, percent(part["fatal"]))


def test_causes_and_imbalance(layers):
    parts = groups(layers.analytics, "causa_acidente_agrupada")
    table = {k: (len(p), mean(p["indice_gravidade"]), percent(p["fatal"])) for k, p in parts.items()}
    often = sorted(table, key=lambda k: (-table[k][0], k))[:20]
    got = sorted(layers.rows(analysis.cause_top_by_frequency), key=lambda r: r.posicao)
    assert [r.causa_acidente_agrupada for r in got] == often
    assert all(close(r.pct, 100 * r.frequencia / len(layers.analytics)) and close(r.indice_medio, table[r.causa_acidente_agrupada][1]) for r in got)
    worst = layers.rows(analysis.cause_severity)
    assert {r.causa_acidente_agrupada for r in worst} == {k for k, t in table.items() if t[0] >= 200}
    assert all(close(r.pct_fatal, table[r.causa_acidente_agrupada][2]) for r in worst)
    sizes = {c: (layers.analytics["classe_gravidade"] == c).sum() for c in CLASSES}
    sizes = {c: n for c, n in sizes.items() if n}
    (row,) = layers.rows(analysis.target_imbalance)
    rare = min(sizes, key=sizes.get)
    assert (row.linhas, row.classe_rara) == (len(layers.analytics), rare)
    assert close(row.pct_classe_rara, 100 * sizes[rare] / row.linhas) and close(row.razao_maior_menor, max(sizes.values()) / sizes[rare])


def test_concentration_of_severity(layers):
    total = layers.segments["indice_gravidade_total"]
    order = sorted(zip(total, layers.segments["trecho"]), key=lambda s: (s[0] is None or s[0] != s[0], -(s[0] or 0), s[1]))
    curve = sorted(layers.rows(analysis.pareto_curve), key=lambda r: r.posicao)
    assert [r.trecho for r in curve] == [t for _, t in order]
    upto = np.cumsum([v or 0 for v, _ in order])
    assert np.allclose([r.pct_risco_acumulado for r in curve], 100 * upto / upto[-1])
    assert np.allclose([r.pct_trechos for r in curve], 100 * np.arange(1, len(order) + 1) / len(order))
    (tenth,) = layers.rows(analysis.worst_decile_share)
    assert tenth.posicao_corte == max(1, len(order) // 10) and math.isclose(tenth.pct_risco, 100 * upto[tenth.posicao_corte - 1] / upto[-1])
    accidents = layers.segments["qtd_acidentes"].astype(int)
    (sparse,) = layers.rows(analysis.segment_sparsity)
    assert (sparse.trechos, sparse.um_acidente) == (len(order), (accidents == 1).sum())
    assert sparse.sem_mortos == sum(not m for m in layers.segments["mortos"])
    (each,) = layers.rows(analysis.accidents_per_segment_summary)
    assert (each.acidentes, each.maximo, each.mediana) == (accidents.sum(), accidents.max(), accidents.median()) and close(each.media, accidents.mean())


def test_frequencies_and_quality(layers):
    frame, n = layers.trusted, len(layers.trusted)
    found = {}
    for row in layers.rows(etl.frequency_table):
        found.setdefault(row.coluna, []).append(row)
    assert len(found) == 12
    for column, rows in found.items():
        sizes = {k: len(p) for k, p in groups(frame, column).items()}
        order = sorted(sizes, key=lambda k: (-sizes[k], k is not None, k or ""))
        rows.sort(key=lambda r: r.rank)
        assert [(r.valor, r.n) for r in rows] == [(k, sizes[k]) for k in order]
        assert all(close(r.pct, 100 * r.n / n) and r.cardinalidade == len(sizes) and r.raros == sum(s <= 5 for s in sizes.values()) for r in rows)
    quality = {r.coluna: r for r in layers.rows(etl.data_quality_profile)}
    assert list(sorted(quality)) == sorted(frame.columns)
    for column, row in quality.items():
        values = [None if v is None or v != v else v for v in frame[column]]
        assert (row.nulos, row.distintos) == (values.count(None), len(set(values))) and row.nao_informado == values.count("Não informado")
    ids = frame[frame["id"].notna()].groupby("id")
    repeated = {r.id: r for r in layers.rows(etl.cross_year_duplicate_ids)}
    assert {k: r.linhas for k, r in repeated.items()} == {k: len(p) for k, p in ids if len(p) > 1}
    for key, row in repeated.items():
        part = ids.get_group(key)
        assert (row.anos, row.ano_min, row.ano_max) == (part["ano_arquivo"].nunique(), part["ano_arquivo"].min(), part["ano_arquivo"].max())
        assert row.versoes_distintas == len({tuple(map(str, v)) for v in part[["mortos", "feridos_graves", "feridos_leves", "km"]].values})


def test_shares_within_conditions(layers):
    tables = {"trusted": (layers.trusted, "classificacao_acidente"), "analytics": (layers.analytics, "classe_gravidade")}
    rows = layers.rows(analysis.crosstab_share)
    seen = {}
    for row in rows:
        frame, outcome = tables[row.camada]
        key = (row.camada, row.condicao)
        if key not in seen:
            seen[key] = {v: groups(p, outcome) for v, p in groups(frame, row.condicao).items()}
        part = seen[key][row.valor]
        whole = sum(map(len, part.values()))
        assert row.n == len(part[row.classe]) and close(row.pct, 100 * row.n / whole)
    assert len(rows) == sum(len(part) for values in seen.values() for part in values.values()) and len(seen) == 9
    wide = {(r.condicao, r.valor): r for r in layers.rows(analysis.crosstab_pivot)}
    for (condition, value), row in wide.items():
        part = seen["analytics", condition][value]
        assert row.total == sum(map(len, part.values()))
        assert close(row.critica, 100 * len(part.get("Crítica", [])) / row.total) and close(row.baixa, 100 * len(part.get("Baixa", [])) / row.total)
    ranked = layers.rows(analysis.worst_class_order)
    assert {(r.condicao, r.valor): r.pct_critica for r in ranked} == {k: r.critica for k, r in wide.items()}
    for condition in {r.condicao for r in ranked}:
        part = sorted((r for r in ranked if r.condicao == condition), key=lambda r: r.posicao)
        assert part == sorted(part, key=lambda r: (-r.pct_critica, r.valor is not None, r.valor or ""))


def test_roads(layers):
    roads = {r.br: r for r in layers.rows(priority.road_profile)}
    parts = groups(layers.analytics, "br")
    assert set(roads) == set(parts)
    for br, part in parts.items():
        row = roads[br]
        assert (row.acidentes, row.mortos or 0, row.ig_total or 0) == (len(part), sum(known(part["mortos"])), sum(known(part["indice_gravidade"])))
        assert close(row.pct_fatal, percent(part["fatal"]), 1) and close(row.pct_noturno, percent(part["periodo_noturno"]), 0)
        assert close(row.pct_urbano, percent(part["uso_solo"] == "Sim"), 0)
    load = sorted(roads.values(), key=lambda r: r.posicao)
    assert load == sorted(load, key=lambda r: (-(r.ig_total or 0), r.br))
    assert [r.br for r in sorted(layers.rows(priority.top_roads_by_load), key=lambda r: r.posicao)] == [r.br for r in load[:12]]
    volume, deadly = (np.median([getattr(r, c) for r in load if getattr(r, c) is not None]) for c in ("acidentes", "pct_fatal"))
    for row in layers.rows(priority.road_volume_lethality):
        high = ["alto" if row.acidentes > volume else "baixo", "alta" if (row.pct_fatal or 0) > deadly else "baixa"]
        assert row.quadrante == f"{high[0]} volume / {high[1]} letalidade"


def intervention(row) -> str:
    cause = unicodedata.normalize("NFC", (row.causa or "").lower())

    def has(*words: str) -> bool:
        return any(w in cause for w in words)

    def at_least(value, limit) -> bool:
        return value is not None and value >= limit

    rules = [
        ("Duplicação + barreira central", row.pista == "Simples" and (at_least(row.pct_fatal, 8) or has("contramão", "ultrapassagem"))),
        ("Iluminação", at_least(row.pct_not, 45) or has("pedestre")),
        ("Geometria/sinalização + redutores", at_least(row.curva, 40) or at_least(row.decl, 40)),
        ("Radar + faixa de ultrapassagem", has("velocidade", "ultrapassagem")),
        ("Blitz de alcoolemia", has("álcool", "alcool")),
        ("Passarela/travessia iluminada", has("pedestre")),
        ("Gestão de tráfego urbano", at_least(row.pct_urb, 60) and not has("pedestre")),
        ("Drenagem + recuperação de pavimento", has("água", "agua", "chuva", "pavimento", "pista escorreg")),
    ]
    return "; ".join(name for name, fits in rules if fits) or "Fiscalização + campanha educativa"


def test_interventions_and_priorities(layers):
    profile = {r.trecho: r for r in layers.rows(priority.segment_profile)}
    advice = {r.trecho: r.intervencao for r in layers.rows(priority.segment_interventions)}
    assert advice == {t: intervention(r) for t, r in profile.items()}
    heavy = sorted(profile.values(), key=lambda r: (-(r.ig_total or 0), r.trecho))[:15]
    lethal = sorted((r for r in profile.values() if r.acidentes >= 5), key=lambda r: (-(r.pct_fatal or 0), -(r.mortos or 0), -(r.ig_total or 0), r.trecho))[:15]
    chosen = layers.rows(priority.priority_list)
    assert {(r.tipo, r.trecho) for r in chosen} == {("hotspot", r.trecho) for r in heavy} | {("letal", r.trecho) for r in lethal}
    assert all(r.intervencao == advice[r.trecho] for r in chosen)
    assert [r.trecho for r in sorted(layers.rows(priority.hotspot_segments), key=lambda r: r.posicao)] == [r.trecho for r in heavy]
    assert [r.trecho for r in sorted(layers.rows(priority.most_lethal_segments), key=lambda r: r.posicao)] == [r.trecho for r in lethal]


def test_hotspots_under_other_weights(layers):
    rows = layers.analytics[layers.analytics["trecho"].notna()]
    points: dict[str, dict[str, int]] = {c: {} for c in ("base", "mortos", "vitimas", "sem_pior")}
    for segment, part in rows.groupby("trecho"):
        worst: dict = {}
        for at, row in enumerate(part.to_dict("records")):
            key = ("row", at) if row["id"] is None or row["id"] != row["id"] else row["id"]
            worst[key] = worst.get(key, 0) + sum(known([row["indice_gravidade"]]))
        dead = sum(known(part["mortos"]))
        points["base"][segment] = sum(worst.values())
        points["sem_pior"][segment] = sum(worst.values()) - max(worst.values())
        points["mortos"][segment] = dead
        points["vitimas"][segment] = dead + sum(known(part["feridos_graves"])) + sum(known(part["feridos_leves"]))
    order = {c: sorted(p, key=lambda s: (-p[s], s)) for c, p in points.items()}
    want = {(c, i + 1, s, int(points[c][s]), order["base"].index(s) + 1) for c in order for i, s in enumerate(order[c][:15])}
    assert {tuple(r)[:5] for r in layers.rows(priority.priority_robustness)} == want


def test_nowcast(layers, spark):
    data = accident_data(spark, layers.folder)
    batches = {r.lote_id: r for r in data.batches.collect()}
    month = {k: r.publicado_em.year * 12 + r.publicado_em.month for k, r in batches.items()}
    first: dict = {}
    for r in data.typed_with_batch.select("ano_arquivo", "id", "data", "lote_id").collect():
        if r.id is not None and r.data and r.data.year == r.ano_arquivo and r.lote_id in batches:
            seen = (batches[r.lote_id].publicado_em, r.data, month[r.lote_id])
            first[r.ano_arquivo, r.id] = min(first.get((r.ano_arquivo, r.id), seen), seen)
    latest = {y: max(m for k, m in month.items() if batches[k].ano_arquivo == y) for y, _ in first}
    lags: dict = {}
    for (year, _), (_, day, seen) in first.items():
        waited = max(0, latest[year] - year * 12 - day.month)
        lags.setdefault((year, day.month, waited), []).append(min(waited, max(0, seen - year * 12 - day.month)))

    def growth(j: int) -> float:
        old = [lag for (_, _, waited), part in lags.items() if waited > j for lag in part]
        before = sum(lag <= j for lag in old)
        return sum(lag <= j + 1 for lag in old) / before if before else 1.0

    longest = max(waited for _, _, waited in lags)
    got = {(r.ano_arquivo, r.mes, r.atraso_maximo): r for r in layers.rows(etl.monthly_nowcast)}
    assert set(got) == set(lags)
    for key, part in lags.items():
        factor = math.prod(growth(j) for j in range(key[2], longest))
        assert got[key].publicados == len(part) and math.isclose(got[key].estimados, len(part) * factor)
