"""Tests for the relational database export, using a database embedded in the Spark process."""

from types import SimpleNamespace

import pytest
from loanprism.plans.ingest import LoadError
from loanprism.sources.database import Database
from loanprism.sources.tables import read_table
from tests.support import rows, table


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="JDBC URL"):
        Database.embedded(SimpleNamespace(sparkContext=SimpleNamespace(master="yarn")))
