import json
import math
from statistics import mean

import numpy as np
import pytest

from aulario.learning import synonyms
from aulario.operators.thesaurus import Thesaurus
from tests import samples
from tests.plain import group_by
from tests.support import make_df, rows, values

THEMED_COURSES = samples.make_themed_catalog()
COURSE_WITHOUT_TERMS = samples.course(999, "¿?")


def test_selects_all_frequent_interests_as_synonym_targets(spark):
    requests_df = make_df(
        spark, "search_requests", [(i, f"tema{i % 300}, raro{i}") for i in range(900)]
    )
    empty_thesaurus = Thesaurus(
        make_df(spark, "terms", []), make_df(spark, "synonyms", [])
    )
    targets_df = synonyms.select_synonym_targets(
        empty_thesaurus, requests_df, min_share=0.003
    )
    assert values(targets_df, "interest") == sorted(f"tema{i}" for i in range(300))
