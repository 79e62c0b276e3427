"""A six-household panel small enough to check by hand (all rows made up for the tests).

Period [2024-01-01, 2024-03-01), projection constant 2000 (P = 2), one purchase-axis cell.
"""

import datetime as dt

from panelkpi.functions.periods import Period
from panelkpi.sources import schemas
from panelkpi.sources.tables import PanelTables

D = dt.date
PERIOD = Period(D(2024, 2, 1), 2)
JAN, FEB = (D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29))

# hhkey: (January weight, stratum), (February weight, stratum), continuous weight, group
HOUSEHOLDS = {
    1: ((1.0, 1), (2.0, 1), 1.5, 1),
    2: ((1.0, 2), (1.0, 1), None, 2),
    3: ((2.0, 1), None, None, 2),
    4: ((3.0, 1), (3.0, 1), 3.0, 1),
    5: ((1.0, 2), (1.0, 2), 1.0, 2),
    6: ((2.0, 2), (2.0, 2), 2.0, None),
}

# id_rec, movedate, hhkey, id_shop, valuetot, volumeto, number, rwcompen (None: no factor row)
LINES = [
    (1, D(2024, 1, 5), 1, 1, 100.0, 500.0, 1.0, 1.0),
    (2, D(2024, 1, 5), 1, 1, 50.0, 250.0, 2.0, 2.0),
    (3, D(2024, 2, 10), 1, 2, 100.0, 500.0, 1.0, 1.0),
    (4, D(2024, 2, 11), 1, 2, 100.0, 500.0, 1.0, 1.5),
    (5, D(2024, 1, 20), 2, 1, 80.0, 400.0, 1.0, 1.0),
    (6, D(2024, 2, 15), 3, 1, 70.0, 300.0, 1.0, 1.0),
    (7, D(2024, 2, 20), 5, 2, 40.0, 200.0, 1.0, 1.25),
    (8, D(2024, 2, 20), 2, 1, 30.0, 100.0, 1.0, None),
    (9, D(2024, 3, 1), 1, 1, 999.0, 999.0, 9.0, 1.0),
]

LOADED = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def tables(spark, projectc: float = 2000.0) -> PanelTables:
    mv = [(r, d, h, 7, s, v, vol, n, None, LOADED) for r, d, h, s, v, vol, n, _ in LINES]
    factors = [(1, r, d, c, None) for r, d, h, s, v, vol, n, c in LINES if c is not None]
    weights, cont, axis_hh, snaps = [], [], [], []
    for h, (jan, feb, u, group) in HOUSEHOLDS.items():
        for month, w in ((JAN, jan), (FEB, feb)):
            if w is not None:
                weights.append((1, h, month[0], month[1], w[1], w[0]))
        last = FEB[0] if feb is not None else JAN[0]
        if u is not None:
            cont.append((1, h, D(2024, 1, 1), D(2024, 2, 29), u))
        if group is not None:
            axis_hh.append((6, group, "", h, last))
        for month in (JAN, FEB):
            snaps.append((h, month[0], "Village" if h in (1, 4) else "Town") + (None,) * 15)
    axis_p = [(1, 1, "", r, d) for r, d, *_ in LINES]
    return PanelTables(
        movements=spark.createDataFrame(mv, schemas.MOVEMENTS),
        movement_factors=spark.createDataFrame(factors, schemas.MOVEMENT_FACTORS),
        monthly_weights=spark.createDataFrame(weights, schemas.MONTHLY_WEIGHTS),
        continuous_weights=spark.createDataFrame(cont, schemas.CONTINUOUS_WEIGHTS),
        panels=spark.createDataFrame([(1, projectc, "test panel")], schemas.PANELS),
        axis_purchase=spark.createDataFrame(axis_p, schemas.AXIS_PURCHASE),
        axis_household=spark.createDataFrame(axis_hh, schemas.AXIS_HOUSEHOLD),
        households=spark.createDataFrame(snaps, schemas.HOUSEHOLDS),
        articles=spark.createDataFrame([], schemas.ARTICLES),
    )
