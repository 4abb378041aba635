"""Small hand-made transfer rows for unit tests (made up for the tests, not real transfers)."""

from walletguard.sources import schema as S


def transfers(spark, rows, labelled=True):
    """rows: dicts with any of the transfer columns; missing ones are NULL."""
    schema = S.TRAIN_SCHEMA if labelled else S.TEST_SCHEMA
    names = [f.name for f in schema.fields]
    data = []
    for i, r in enumerate(rows):
        base = {S.ID: f"t{i:03d}", S.PERIOD: 1, S.OPERATION: "op_01", S.ORIGIN: "a", S.LABEL: 0}
        base.update(r)
        data.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(data, schema)


# The boundary cases of the ledger rules: (name, amount, ob, oa, db, da).
BOUNDARY = [
    ("clean", 100.0, 500.0, 400.0, 50.0, 150.0),
    ("frozen", 100.0, 500.0, 500.0, 0.0, 0.0),
    ("zero_amount", 0.0, 500.0, 500.0, 50.0, 50.0),
    ("half_unit", 100.0, 500.0, 499.5, 50.0, 150.0),
    ("on_tolerance", 100.0, 500.0, 400.5, 50.0, 150.0),
    ("drained", 19000.0, 19000.0, 0.0, 0.0, 19000.0),
    ("overdrawn", 100.0, -1.0, -101.0, 50.0, 150.0),
    ("nearly_empty_receiver", 100.0, 500.0, 400.0, 0.5, 100.5),
    ("missing_amount", None, 500.0, 400.0, 50.0, 150.0),
]


def boundary_frame(spark):
    rows = [{S.ID: n, S.AMOUNT: a, S.OB: ob, S.OA: oa, S.DB: db, S.DA: da, S.OPERATION: "op_03"}
            for n, a, ob, oa, db, da in BOUNDARY]
    return transfers(spark, rows)
