import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from productlake.session import build_session
from productlake.sources.store import Store
from tests.support.made_up import ShopDataGenerator, write_shop_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # A time zone with DST exposes any step that accidentally localizes timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def build_shop(tmp_path_factory, sample_shop):
    """Return a factory that writes the given rows to a dataset directory. Omitted tables are empty."""
    return lambda **tables: write_shop_dataset(
        tmp_path_factory.mktemp("shop"), tables, like=sample_shop
    )


@pytest.fixture(scope="session")
def messy_shop(build_shop):
    return build_shop(**ShopDataGenerator(1).tables())


@pytest.fixture(scope="session")
def empty_shop(build_shop):
    return build_shop()


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a partial write and asserts that the enclosed block fails.

    The first write to the given table appends about half of the rows and then raises.
    """

    @contextmanager
    def fail_on_write(table, load_id=None):
        original_append = Store.append

        def append_half_and_fail(store, target_table, df, current_load_id):
            if target_table is not table or load_id not in (None, current_load_id):
                return original_append(store, target_table, df, current_load_id)
            original_append(
                store, target_table, df.filter("hash(*) > 0"), current_load_id
            )
            raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Store, "append", append_half_and_fail)
            yield

    return fail_on_write
