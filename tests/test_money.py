"""Money products against exact decimal arithmetic."""

import decimal
import random

from tidemark.functions.money import product_rounded


def test_products_of_any_size_are_rounded_once(spark):
    r = random.Random(11)
    number = lambda digits: decimal.Decimal(r.randrange(-(10**digits), 10**digits)).scaleb(-4)
    pairs = [(number(a), number(b)) for a in (3, 6, 12, 17, 20) for b in (3, 6, 12, 17) for _ in range(60)]
    pairs += [(decimal.Decimal(a), decimal.Decimal(b)) for a, b in (("0.0005", "0.1000"), ("-0.0005", "0.1000"), ("1000000000000000.0005", "0.1000"), ("0", "-5"))]
    rows = spark.createDataFrame([*pairs, (None, decimal.Decimal(1))], "a decimal(20,4), b decimal(20,4)").select("a", "b", product_rounded("a", "b").alias("p")).collect()
    with decimal.localcontext(decimal.Context(prec=60)):
        for a, b, p in rows:
            assert p == (None if a is None else (a * b).quantize(decimal.Decimal("0.0001"), decimal.ROUND_HALF_UP))
