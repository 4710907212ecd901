"""Loan repayment schedules, stepped for a whole Arrow batch of credits at once.

Spark has no loop over months short of a per-row fold of interpreted
lambdas, so the schedule runs as a pandas UDF: each month is one numpy
operation over every unpaid credit of the batch, and the loop ends as
soon as all of them are repaid. Work per credit is bounded by the month
limit.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Ship these small functions inside each task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MONTHS = 1200

PAYOFF_TYPE = StructType([StructField("months", IntegerType()), StructField("total_paid", DoubleType())])


def payoff_schedule(principal: pd.Series, rate: pd.Series, payment: pd.Series,
                    max_months: int = MAX_MONTHS) -> pd.DataFrame:
    """Months to repay and total paid; each month the balance grows by rate / 12, then the payment is made."""
    balance = principal.astype("float64").to_numpy(na_value=np.nan).copy()
    r = rate.astype("float64").to_numpy(na_value=np.nan)
    pay = payment.astype("float64").to_numpy(na_value=np.nan)
    usable = ~(np.isnan(balance) | np.isnan(r) | np.isnan(pay))
    factor = 1.0 + r / 12
    months = np.zeros(len(balance), dtype=np.int64)
    paid = np.zeros(len(balance), dtype=np.float64)
    active = usable & (balance > 0)
    for _ in range(max_months):
        if not active.any():
            break
        grown = balance[active] * factor[active]
        step = np.minimum(pay[active], grown)
        balance[active] = grown - step
        months[active] += 1
        paid[active] += step
        active = usable & (balance > 0)
    done = usable & (balance <= 0)
    return pd.DataFrame({
        "months": pd.Series(months, dtype="Int32").where(done),
        "total_paid": pd.Series(np.where(done, paid, np.nan)),
    })


@F.pandas_udf(PAYOFF_TYPE)
def payoff(principal: pd.Series, rate: pd.Series, payment: pd.Series) -> pd.DataFrame:
    return payoff_schedule(principal, rate, payment)


def payments_by_month(after: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas``: what credits pay in each month later than ``after``, summed by currency within a batch.

    Months are whole numbers, twelve to a year. Rows have id_currency, first
    and last (the months in which the credit runs), sum, rate and payment. A
    credit that lacks one of the last three pays nothing, and one that is
    repaid keeps its months, with nothing paid.
    """
    def paid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            terms = batch[["sum", "rate", "payment"]].astype("float64")
            balance, rate, payment = terms.where(terms.notna().all(axis=1), 0.0).to_numpy().T.copy()
            currencies, own = np.unique(batch["id_currency"].to_numpy(), return_inverse=True)
            first, last = batch["first"].to_numpy(), batch["last"].to_numpy()
            for month in range(first.min(), last.max() + 1):
                runs = (first <= month) & (month <= last)
                grown = balance[runs] * (1 + rate[runs] / 12)
                step = np.minimum(payment[runs], grown)
                balance[runs] = grown - step
                if month > after and runs.any():
                    seen = np.bincount(own[runs], minlength=len(currencies)) > 0
                    total = np.bincount(own[runs], weights=step, minlength=len(currencies))
                    yield pd.DataFrame({"id": currencies[seen], "month": month, "payments_in": total[seen]})
    return paid
