"""Properties of the text expressions against plain-Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestar.functions.text import characters, split_keep_inner

ALPHABET = st.sampled_from(["a", "b", "|", ",", " ", "", "é", "😀", "\n", "\\", "E", "Q"])
TEXTS = st.lists(ALPHABET, max_size=12).map("".join)


def _python_split(text, sep):
    """Split on a literal separator, dropping trailing empty tokens only."""
    parts = text.split(sep)
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=20), sep=st.sampled_from(["|", ",", " ", "\\E", "a|"]))
def test_split_matches_python(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", sep)).collect()]
    assert got == [_python_split(t, sep) for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXTS, min_size=1, max_size=20))
def test_characters_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(characters("v")).collect()]
    assert got == [list(t) if t else [""] for t in texts]
