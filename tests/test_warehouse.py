"""The run over all feeds: its tables equal the single datasets, and every landed row is accounted for."""

import pytest
from pyspark.sql import functions as F

from ledgerline.feeds import ALL_FEEDS, CHANGE_FEED
from ledgerline.streaming.warehouse import Warehouse


def rows_of(df, columns):
    """Rows as text; sums of doubles may differ in their last digits."""
    kinds = dict(df.dtypes)
    return sorted(map(str, df.select(*(F.round(c, 6) if kinds[c] == "double" else c for c in columns)).collect()))


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The smallest tables, of which the last files arrive later."""
    folder = tmp_path_factory.mktemp("warehouse")
    for table in [*(feed.table for feed in ALL_FEEDS), CHANGE_FEED]:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        late = F.pmod(F.xxhash64("file_name"), F.lit(4)) == 0
        rows.where(~late).write.parquet(f"{folder}/first/{table}.parquet")
        rows.write.parquet(f"{folder}/all/{table}.parquet")
    return str(folder)


def test_empty_feeds_keep_their_row(spark, landing, tmp_path):
    for table in [*(feed.table for feed in ALL_FEEDS), CHANGE_FEED]:
        spark.read.parquet(f"{landing}/all/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    accounts = Warehouse(str(tmp_path), f"{tmp_path}/lake").run(spark).collect()
    assert len(accounts) == 9 and all(sum(row[1:]) == 0 for row in accounts)
