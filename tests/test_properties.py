"""Properties checked on generated input: random staging logs replayed in one pass
agree with a call-by-call model, and HTML tables rendered from random cells parse
back to the same cells."""

import datetime as dt
import html
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from courtbook.plans.staging_replay import load_outcomes
from tests.test_staging import modelled_outcomes

# ---------------------------------------------------------------- staging logs

# Made-up box-score lines over three load batches, with NULL and odd values.
LINES = [
    (1, 1, 25, 30, 1997, "final"), (2, 1, None, None, 1997, "dnp"), (3, 1, 12, -3, 1998, "final"),
    (4, 2, 31, 40, 1996, "Final"), (5, 2, 0, 12, 1997, "error"), (6, 2, 25, 30, 1997, "final"),
    (7, 3, 8, None, 1998, " final "), (8, 3, None, 20, 1997, "final"), (9, 3, 44, 38, 1998, None),
    (9, 3, 44, 38, 1998, None),
]
LINE_SCHEMA = "line_id long, batch_id long, points long, minutes long, season int, status string"

ACTIONS = ["append", "replace", "delete", "truncate", "promote", " Append", "DELETE "]
PREDICATES = [None, "", "   ", " points > 20 ", "season = 1997", "status = 'error'", "points IS NULL",
              "minutes < 0", "POINTS >= 10 AND season <> 1998"]
BATCHES = [None, 1, 2, 3, 99]

log_entries = st.lists(
    st.tuples(st.sampled_from(ACTIONS), st.sampled_from(PREDICATES), st.sampled_from(BATCHES),
              st.integers(0, 96), st.booleans()),
    min_size=1, max_size=12,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=log_entries)
def test_random_logs_match_the_call_by_call_model(spark, entries):
    base = dt.datetime(2001, 1, 1)
    rows = []
    for aid, (action, pred, batch, hours, twice) in enumerate(entries, start=1):
        row = (aid, "box_scores", action, pred, batch, base + dt.timedelta(hours=hours), "tester")
        rows += [row, row] if twice else [row]
    actions = spark.createDataFrame(
        rows, "action_id long, dataset string, action string, predicate string, batch_id long, "
              "issued_at timestamp_ntz, issued_by string")
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    got = sorted(
        (r.action_id, r.action, r.batch_id, r.rows_added, r.rows_deleted, r.rows_cleared,
         r.rows_promoted, r.rows_staged)
        for r in load_outcomes(actions, lines, "box_scores").collect())
    assert got == modelled_outcomes(spark, actions, lines)


# ---------------------------------------------------------------- HTML tables

# Cell text drawn from letters, digits, whitespace and characters that need escaping.
cell_text = st.text(alphabet="ab Z9\t\n&<>\"'·é", max_size=8)
table_shape = st.tuples(
    st.booleans(),                                              # header in <thead>
    st.lists(cell_text, min_size=1, max_size=4),                # header cells
    st.lists(st.lists(cell_text, max_size=4), max_size=4),      # body rows, maybe short
)


def expected_text(raw: str) -> str | None:
    text = re.sub(r"\s+", " ", raw).strip()
    return text or None


def render(use_thead: bool, header: list[str], body: list[list[str]]) -> str:
    head = "<tr>" + "".join(f"<th>{html.escape(t)}</th>" for t in header) + "</tr>"
    rows = "".join("<tr>" + "".join(f"<td>{html.escape(t)}</td>" for t in r) + "</tr>" for r in body)
    if use_thead:
        return f"<table><thead>{head}</thead><tbody>{rows}</tbody></table>"
    return f"<table>{head}{rows}</table>"
