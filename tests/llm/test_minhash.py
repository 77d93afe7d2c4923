import random

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import queries
from tests.support import assert_matches_sql, rows_of


def test_document_components_match_sql(spark, small_data):
    result_df = queries.document_components(spark, small_data)
    assert_matches_sql(result_df, small_data, queries.DOCUMENT_COMPONENTS_SQL)
