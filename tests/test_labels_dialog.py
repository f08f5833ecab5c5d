"""Label consensus, annotator agreement and transcript assembly against DuckDB."""

from __future__ import annotations

import pytest

from quarry.plans import dialog, labels
from tests.oracle import assert_same, duck

CASES = [(labels.label_consensus, labels.LABEL_CONSENSUS_SQL),
         (labels.annotator_agreement, labels.ANNOTATOR_AGREEMENT_SQL),
         (dialog.dialog_transcripts_build, dialog.DIALOG_TRANSCRIPTS_BUILD_SQL),
         (dialog.conversation_assemble, dialog.CONVERSATION_ASSEMBLE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    df = job(spark, base)
    assert df.count() > 0
    assert_same(df, duck(base), sql)


def test_role_order_rules(spark):
    # made-up dialogue rows covering each role-order rule
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"),
            (2, 1, "assistant", "a"), (2, 2, "user", "u"),
            (3, 1, "user", "u"), (3, 1, "user", "u"), (3, 2, "assistant", "x"), (3, 2, "assistant", "y"),
            (4, 1, "user", "u"), (4, None, "assistant", "lost"), (4, 2, "user", "again"),
            (5, 0, "system", "s"), (5, 1, "system", "s2"), (5, 2, "user", "u")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in dialog.assemble(df).collect()}
    assert got[1].roles_ok and got[1].ends_with_assistant and got[1].n_turns == 3
    assert not got[2].roles_ok
    assert not got[3].roles_ok and got[3].n_turns == 3
    assert [t.text for t in got[3].transcript] == ["u", "x", "y"]
    assert not got[4].roles_ok and got[4].n_turns == 2 and not got[4].ends_with_assistant
    assert not got[5].roles_ok


def test_transcript_flags(spark):
    # made-up chat turns: padded roles, an unknown role, a resent turn and a gap
    rows = [(1, 0, " User ", " hi ", "2026-03-01 10:00:00"), (1, 1, "assistant", "old", "2026-03-01 10:00:01"),
            (1, 1, "assistant", "new", "2026-03-01 10:00:05"), (1, 3, "bot", "x", "2026-03-01 10:00:06"),
            (1, 4, "assistant", "", "2026-03-01 10:00:07"), (2, 5, "tool", None, "2026-03-01 10:00:00")]
    df = spark.createDataFrame(rows, "conv_id long, turn_index int, role string, text string, sent_at string") \
        .selectExpr("conv_id", "turn_index", "role", "text", "CAST(sent_at AS TIMESTAMP) AS sent_at")
    got = {r.conv_id: r for r in dialog.transcripts(df).collect()}
    c1 = got[1]
    assert [(t.turn_index, t.role, t.text) for t in c1.turns] == [(0, "user", "hi"), (1, "assistant", "new"),
                                                                   (4, "assistant", "")]
    assert c1.has_gap and c1.repeated_role and not c1.ends_with_user and c1.n_empty == 1
    assert got[2].n_turns == 1 and got[2].n_empty == 1 and not got[2].has_gap and not got[2].repeated_role
