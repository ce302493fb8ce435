import pytest
from pyspark.sql import SparkSession

from loanprism.book import LoanBook
from loanprism.operators import skew
from loanprism.schemas import TABLES
from loanprism.session import build_session
from loanprism.sources.store import TableStore
from loanprism.sources.tables import read_table
from tests import odd_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Disable AQE coalescing so that small inputs still test correctness across partitions.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the per-task row limit so that hot loans in the test tables count as skewed, as they would in production."""
    monkeypatch.setattr(skew, "ONE_TASK_ROWS", 50)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {name: [] for name in TABLES})


@pytest.fixture(scope="session")
def code_book(spark, small_dir):
    return read_table(spark, small_dir, "code_book")


@pytest.fixture
def book(spark, tmp_path) -> LoanBook:
    return LoanBook(spark, str(tmp_path / "book"))


@pytest.fixture
def filled_book(book, odd_dir) -> LoanBook:
    book.adopt(
        loans=f"{odd_dir}/loans.parquet", risk_scores=f"{odd_dir}/risk_scores.parquet"
    )
    return book


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
