"""The Spark time parse agrees with a plain-Python reading of the lenient layout."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from behaviorhour.functions.times import hour_key

LAYOUT = re.compile(
    r"^[ \t]*([0-9]{4})-[ \t]*([0-9]{1,2})-[ \t]*([0-9]{1,2}) [ \t]*([0-9]{1,2}):[ \t]*([0-9]{1,2}):[ \t]*([0-9]{1,2})(?![0-9])"
)


def expected_key(text):
    """Brute-force hour key: calendar arithmetic on the matched fields."""
    m = LAYOUT.match(text) if text is not None else None
    if not m:
        return 0
    y, mo, d, h, mi, s = map(int, m.groups())
    year, month = y + (mo - 1) // 12, (mo - 1) % 12 + 1
    days = (datetime.date(year, month, 1) - datetime.date(1970, 1, 1)).days + d - 1
    seconds = days * 86400 + h * 3600 + mi * 60 + s
    hours = abs(seconds) // 3600 * (1 if seconds >= 0 else -1)
    return hours * 3600


blank = st.sampled_from(["", " ", "  ", "\t", " \t"])
number = st.integers(min_value=0, max_value=99).flatmap(
    lambda n: st.sampled_from([str(n), f"{n:02d}"])
)
texts = st.builds(
    lambda b0, y, b1, mo, b2, d, sep, b3, h, b4, mi, b5, s, tail: (
        f"{b0}{y:04d}-{b1}{mo}-{b2}{d}{sep}{b3}{h}:{b4}{mi}:{b5}{s}{tail}"
    ),
    blank, st.integers(min_value=1000, max_value=9900), blank, number, blank, number,
    st.sampled_from([" ", " ", " ", "T", "  "]), blank, number, blank, number, blank, number,
    st.sampled_from(["", "", ".123", "x", "5", "\n", " 10"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(texts, st.text(max_size=12), st.none()), min_size=20, max_size=60))
def test_hour_key_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["k"] for r in df.select(hour_key("t").alias("k")).collect()]
    assert got == [expected_key(v) for v in values]
