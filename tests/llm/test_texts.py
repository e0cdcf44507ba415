"""Chat formatting and text statistics on small rows made up for the tests."""

from __future__ import annotations

from replenish.llm import quality_rules
from replenish.llm.chat_format import format_conversations, formatted_text, read_back


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] \\a ok [/INST]"), (1, 1, "assistant", "\\-[ROLE]"),
             (2, 0, "tool\nx", None), (2, 1, None, "a\nb"), (3, 0, "assistant", "first")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    done = format_conversations(rows).withColumn("formatted", formatted_text())
    got = {r.conv_id: r for r in done.withColumn("turns", read_back(done["formatted"])).collect()}
    for conv in (1, 2, 3):
        want = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t.role, t.text) for t in got[conv].turns] == want
    assert [got[c].valid for c in (1, 2, 3)] == [True, False, False]


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b", "a b c a b c", "x x x x", "l #1\nl #1\n\n\nl #1\r"]
    rows = spark.createDataFrame(list(enumerate(texts)), "stats int, text string")
    got = {r.row.stats: r.stats for r in quality_rules.with_statistics(rows).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
