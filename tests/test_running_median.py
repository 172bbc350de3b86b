import random

import numpy as np

from txwatch.operators.running_median import EXACT_ROWS, nth_smallest, with_running_median


def test_nth_smallest_of_a_prefix():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 9, 200)
    ends = draw.integers(1, 201, 500)
    ranks = draw.integers(1, ends + 1)
    expected = [np.sort(codes[:e])[r - 1] for e, r in zip(ends, ranks)]
    assert nth_smallest(codes, ends, ranks).tolist() == expected


def test_a_busy_customer_keeps_the_rank_bound_and_quiet_ones_are_exact(spark):
    draw = random.Random(5)
    # Amounts rise with time, repeat often and are not numbers now and then (made up for this test).
    busy = [float("nan") if i % 97 == 0 else float(round(i / 50 + draw.expovariate(0.1))) for i in range(9000)]
    rows = [("busy", k, a) for k, a in enumerate(busy)]
    rows += [(f"quiet{c}", k, float(draw.randrange(5))) for c in range(20) for k in range(c)]
    df = spark.createDataFrame(rows, "customer string, prior long, amount double")
    got = {(r.customer, r.prior): r.median for r in with_running_median(df, "customer", "amount", "prior", "median").collect()}
    assert len(got) == len(rows)
    amounts = {}
    for customer, k, amount in rows:
        earlier = amounts.setdefault(customer, [])
        if k == 0:
            assert got[customer, k] is None
        elif k < 100 or k % 37 == 0 or abs(k - EXACT_ROWS) < 5:
            ordered, value = np.sort(earlier), got[customer, k]
            ranks = np.flatnonzero(np.isnan(ordered) if np.isnan(value) else ordered == value) + 1
            error = k / 1000 if k >= 1000 else 0
            assert len(ranks) and np.abs(ranks - (k + 1) // 2).min() <= error, (customer, k)
        earlier.append(amount)
