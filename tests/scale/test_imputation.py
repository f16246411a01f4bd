"""Check that imputation sorts its time series in partitions of bounded size."""

from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airlens.models import imputation
from airlens.sources.scratch import materialize
from tests.costs import make_daily_readings
from tests.rows import locations


def test_partition_size_stays_bounded_as_input_grows(spark, work):
    stations = locations(spark, dict.fromkeys(range(200), "Pune"))
    with (
        mock.patch.object(imputation, "READINGS_PER_TASK", 1000, create=True),
        mock.patch.object(
            imputation, "materialize", wraps=materialize
        ) as materialize_spy,
    ):
        assert (
            imputation.impute_missing_days(
                make_daily_readings(spark, 200), stations, work
            ).count()
            == 2 * 200
        )
    sorted_days = materialize_spy.call_args_list[0].args[0]
    assert (
        sorted_days.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )
