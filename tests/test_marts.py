"""The wide operation table and the city currency mix, against SQL with the Unicode city rule applied in Python."""

import unicodedata
import uuid
from collections import defaultdict

import pytest
from helpers import assert_same_rows, duck, rows_of_pandas, rows_of_spark

from ledgerlake.plans import marts
from ledgerlake.sources.catalog import create_database
from ledgerlake.sources.tables import Tables


def city(place):
    if not isinstance(place, str) or "," not in place:
        return None
    return unicodedata.normalize("NFKC", place.split(",")[0]).lower().strip() or None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_operation_mart(spark, data_root, tmp_path, scale):
    base, database = f"{data_root}/{scale}", f"mart_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, str(tmp_path / database))
    got = marts.write_operation_mart(spark, Tables(spark, base), database)
    assert got.columns == ["id", "date", "amount", "blocked", "city", "currency", "amount_rub", "card_type", "own_card", "owners"]
    expected = duck(marts.OPERATION_MART_SQL, base)
    expected["place"] = expected["place"].map(city)
    assert_same_rows(rows_of_spark(got), rows_of_pandas(expected))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_currency_mix_by_city(spark, data_root, scale):
    base, cells = f"{data_root}/{scale}", defaultdict(lambda: [0, None, None])
    for place, currency, name, n, rub, moved in rows_of_pandas(duck(marts.CURRENCY_COUNTS_BY_PLACE_SQL, base)):
        if city(place):
            cell = cells[city(place), currency, name]
            cell[0] += n
            if rub is not None:
                cell[1:] = (cell[1] or 0.0) + rub, (cell[2] or 0.0) + moved
    rows, moved_in = defaultdict(int), defaultdict(float)
    for (place, *_), (n, _, moved) in cells.items():
        rows[place] += n
        moved_in[place] += moved or 0.0
    expected = [(*key, n, n / rows[key[0]], rub, moved / moved_in[key[0]] if moved is not None and moved_in[key[0]] else None)
                for key, (n, rub, moved) in cells.items()]
    assert_same_rows(rows_of_spark(marts.currency_mix_by_city(Tables(spark, base))), expected, tol=1e-7)
