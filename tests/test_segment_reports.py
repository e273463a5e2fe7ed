"""Segment profiles, backtest, secondary accidents and target choice against plain pandas, on rows invented for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from roadrisk.operators import segments

ANALYTICS = (
    "ano_arquivo int, trecho string, uf string, br string, mortos int, indice_gravidade int, fatal boolean, periodo_noturno boolean, "
    "uso_solo string, tem_curva boolean, tem_declive boolean, tipo_pista string, causa_acidente_agrupada string, veiculos int"
)


def rounded(value: float, digits: int = 0) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def share(flags: list, digits: int = 0) -> float | None:
    known = [bool(f) for f in flags if f is not None]
    return rounded(100 * sum(known) / len(known), digits) if known else None


def usual(values: list) -> str | None:
    known = [v for v in values if v is not None]
    return min(set(known), key=lambda v: (-known.count(v), v)) if known else None


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    out = []
    for _ in range(900):
        year = rng.choice([2023, 2024, 2024, 2025, 2027])
        segment = rng.choice([None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
        deaths = rng.choice([0, 0, 0, 1, 2, None])
        out.append((year, segment, "MG", "116", deaths, rng.choice([0, 2, 12, 14, None]), bool(deaths), rng.random() < 0.5, rng.choice(["Sim", "Não"]),
                    rng.random() < 0.5, rng.random() < 0.2, rng.choice(["Simples", "Dupla", None]), rng.choice(["x", "y", "z"]), rng.randint(1, 4)))
    # The year 2026 has rows, but none with a segment that qualifies for the most lethal ones.
    return out + [(2026, "A", "MG", "116", 0, 0, False, False, "Sim", False, False, None, "x", 1)]


def test_backtest_equals_pandas(spark, rows):
    data = pd.DataFrame(rows, columns=[c.split()[0] for c in ANALYTICS.split(", ")]).dropna(subset=["trecho"])

    def chosen(year: int) -> dict[str, set]:
        part = data[data["ano_arquivo"] == year]
        table = [(t, len(g), g["mortos"].sum(), g["indice_gravidade"].sum(), share(list(g["fatal"]))) for t, g in part.groupby("trecho")]
        worst = sorted(table, key=lambda r: (-r[3], r[0]))
        lethal = sorted((r for r in table if r[1] >= 5), key=lambda r: (-r[4], -r[2], -r[3], r[0]))
        return {n: {r[0] for r in x} for n, x in (("hotspot", worst[:15]), ("letal", lethal[:15]), ("decil", worst[: max(1, len(worst) // 10)]))}

    got = {(r.ano_base, r.tipo): r for r in segments.priority_backtest(spark.createDataFrame(rows, ANALYTICS)).collect()}
    assert set(got) == {(y, t) for y in (2023, 2024, 2025, 2026) for t in ("hotspot", "letal", "decil")}
    assert got[2026, "letal"].trechos == 0 and got[2026, "letal"].pct_ig_base is None
    for (year, kind), row in got.items():
        picked, after = chosen(year)[kind], chosen(year + 1)[kind]
        assert (row.trechos, row.repetidos) == (len(picked), len(picked & after))
        for name, column in (("mortos", "mortos"), ("ig", "indice_gravidade")):
            for at, suffix in ((year, "base"), (year + 1, "seguinte")):
                part = data[data["ano_arquivo"] == at]
                whole, value = part[column].sum(), row[f"pct_{name}_{suffix}"]
                held = part[part["trecho"].isin(picked)][column].sum()
                assert value == pytest.approx(100 * held / whole) if whole else value is None


def test_secondary_accidents_equal_a_search_over_all_pairs(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 2, 28, 20)
    rows = []
    for _ in range(500):
        at = start + dt.timedelta(seconds=rng.choice([0, 7200, 7201, 3599]) + 600 * rng.randint(0, 60))
        rows.append((rng.randint(1, 300), "MG", rng.choice(["116", "101", "Não informado"]), at.date(), f"{at:%H:%M:%S}", rng.choice([0.0, 2.0, 2.0004, 2.0006, 3.5, 4.001, 5.9996])))
    rows += rows[:40] + [(None, "MG", "116", start.date(), "20:00:00", 1.0), (7, "MG", "116", None, "20:00:00", 1.0), (8, "MG", "116", start.date(), None, 1.0), (9, "MG", "116", start.date(), "20:00:01", None)]
    expected: dict[tuple, list] = {}
    usable = [(i, br, dt.datetime.combine(d, dt.time.fromisoformat(t)), rounded(km, 3)) for i, _, br, d, t, km in rows if None not in (i, d, t, km) and br != "Não informado"]
    for i, br, at, km in usable:
        for j, other, before, place in usable:
            gap = (at - before).total_seconds()
            if i != j and br == other and 0 < gap <= 7200 and round(abs(km - place), 6) <= 2:
                expected.setdefault(("MG", br, i), []).append((j, int(gap)))
    frame = spark.createDataFrame(rows, "id bigint, uf string, br string, data date, horario string, km double")
    got = {tuple(r)[:3]: (r.anteriores, r.intervalo_s) for r in segments.secondary_accidents(frame).collect()}
    assert got == {k: (len({j for j, _ in v}), min(g for _, g in v)) for k, v in expected.items()}
