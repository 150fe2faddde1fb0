"""Power events, crew demand and input drift against plain Python."""

from collections import defaultdict
from math import isnan, log

import pytest

from noctua.operators.drift import SECTOR_INPUTS
from noctua.plans import medallion, service
from noctua.schema import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, WAIT
from tests.conftest import data_root, normalise


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


@pytest.fixture(scope="module")
def silver(spark, root):
    return medallion.silver_tickets(spark, root).collect()


def test_external_power_events(spark, root, silver):
    sectors, expected = defaultdict(list), []
    for r in silver:
        if r["flag_en_bateria"] and r["cable_padre"] is not None:
            sectors[r["cable_padre"]].append(r)
    for sector, rows in sectors.items():
        events = []
        for r in sorted(rows, key=lambda r: r["hora_caida"]):
            if not events or r["hora_caida"] > max(x["hora_restablecimiento"] for x in events[-1]):
                events.append([])
            events[-1].append(r)
        for event in events:
            largest = lambda column: sum(max(r[column] or 0 for r in event if r["ticket"] == t)
                                         for t in {r["ticket"] for r in event})
            if largest("cantidad_nodos") >= 2:
                expected.append((sector, min(r["hora_caida"] for r in event),
                                 max(r["hora_restablecimiento"] for r in event),
                                 len({r["ticket"] for r in event}), largest("cantidad_nodos"),
                                 largest("clientes_afectados"),
                                 len({r["ticket"] for r in event if r["forma_resolucion"] == "CUADRILLA"})))
    assert normalise(service.external_power_events(spark, root).collect()) == normalise(expected)


def test_crew_demand(spark, root, silver):
    def action(r):
        waits = (r["flag_en_bateria"] and (r["nodos_sector_en_bateria"] or 0) >= 2
                 and r["correlacion_grafica_monitoreo"] and not r["falla_simultanea_nodo_arpon"])
        return WAIT if waits else "crew"

    crews = defaultdict(bool)
    for r in silver:
        crews[r["region"], r["ticket"], r["hora_caida"], r["hora_restablecimiento"]] |= action(r) != WAIT
    days, expected = {(o[0], o[2].date()) for o in crews}, []
    for region, day in days:
        own = [(o[2], o[3], crew) for o, crew in crews.items()
               if o[0] == region and o[2].date() <= day <= o[3].date()]
        # The most are in progress when one begins, or at midnight.
        moments = {start for start, *_ in own if start.date() == day}
        moments.add(min(moments).replace(hour=0, minute=0, second=0, microsecond=0))
        running = [[crew for start, end, crew in own if start <= m <= end] for m in moments]
        expected.append((region, day, max(map(len, running)), max(map(sum, running))))
    assert normalise(service.crew_demand(spark, root).collect()) == normalise(expected)


def test_input_drift(spark, root, silver):
    months, found = defaultdict(list), {}
    for r in silver:
        months[r["hora_caida"].date().replace(day=1)].append(r)
    base = months[min(months)]
    high = lambda x: (isnan(x), 0 if isnan(x) else x)
    for column in NUMERIC_FEATURES + FLAG_FEATURES + CATEGORICAL_FEATURES:
        if column in SECTOR_INPUTS:
            continue
        known = sorted(high(float(r[column])) for r in base
                       if column in NUMERIC_FEATURES and r[column] is not None)
        deciles = [known[-(-k * len(known) // 10) - 1] for k in range(1, 10)] if known else []

        def classes(rows):
            n = defaultdict(int)
            for r in rows:
                x = r[column]
                n[x if x is None or column not in NUMERIC_FEATURES
                  else sum(d < high(float(x)) for d in deciles)] += 1
            return n

        before = classes(base)
        for month, rows in months.items():
            now, psi = classes(rows), 0.0
            for c in {*before, *now}:
                p, q = max(now[c] / len(rows), 1e-4), max(before[c] / len(base), 1e-4)
                psi += (p - q) * log(p / q)
            found[column, month] = (len(rows), pytest.approx(psi, abs=1e-9))
    got = {(r["columna"], r["mes"]): (r["n"], r["psi"]) for r in service.input_drift(spark, root).collect()}
    assert got == found
