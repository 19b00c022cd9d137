"""The linear price model on plain Python decimals, to check the scorers against."""

from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd

from autovalue.operators.scoring import SHARE_BOUNDS


def linear_model_pandas(coefficients, bounds=SHARE_BOUNDS):
    """The linear model as a pandas function, for use with :func:`pandas_scorer`.

    It computes the same decimals as :func:`linear_scorer`, on Python
    ``Decimal`` values, and serves to check the adapter against the
    built-in scorer.
    """
    lo, hi = bounds
    params = coefficients.to_dict("records")
    q2, q4 = Decimal("0.01"), Decimal("0.0001")

    def predict(batch):
        rows = []
        for req in batch.to_dict("records"):
            reg, val = req["select_regDate"], req["select_partition_month"]
            mile, price = req["select_mile"], req["select_model_price"]
            age = None
            if reg is not None and val is not None and not pd.isna(reg) and not pd.isna(val):
                age = (Decimal((val - reg).days) / Decimal(365)).quantize(q2, ROUND_HALF_EVEN)
            for p in params:
                fb = pm = None
                if age is not None and mile is not None and price is not None and not pd.isna(mile) and not pd.isna(price):
                    share = p["intercept"] + p["per_year"] * age + p["per_mile"] * mile
                    share = min(max(share, lo), hi)
                    fb = (price * share).quantize(q4, ROUND_HALF_EVEN)
                    pm = (fb * p["pm_factor"]).quantize(q4, ROUND_HALF_EVEN)
                rows.append({**req, "province": p["province"], "fb": fb, "pm": pm})
        return pd.DataFrame(rows)

    return predict
