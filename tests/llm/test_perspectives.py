"""Dialogue perspectives against a plain Python rendering."""

from __future__ import annotations

from collections import defaultdict

from cadence.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"

#: Made-up dialogues, with a null in every column, a tie, a repeated row and an empty text.
TURNS = [
    (1, 0, "system", "Be kind.", "q"),
    (1, 1, "ana", "Hi", "q"),
    (1, 2, "bo", "Hello, Ana", "q"),
    (1, 3, "cy", None, "q"),
    (1, 4, "ana", "", "q"),
    (2, 0, "ana", "alone", "q"),
    (2, None, "bo", "no number", "q"),
    (2, 1, None, "who says this?", "q"),
    (2, 1, "cy", "tie b", "q"),
    (2, 1, "cy", "tie a", "q"),
    (2, 1, "cy", "tie a", "q"),
    (3, 0, "system", "nobody speaks", "q"),
    (None, 0, "ana", "no dialogue id", "q"),
] + [(4, i, "ana" if i % 2 else "bo", f"line {i}", "q") for i in range(11)]


def plain(turns, most):
    talks = defaultdict(set)
    for conv, turn, role, text, _ in turns:
        talks[conv].add((turn is None, turn or 0, role is None, role or "", text is not None, text or ""))
    out = {}
    for conv, said in talks.items():
        said = sorted(said)
        for speaker in {s[3] for s in said if not s[2]} - {"system"}:
            for part in range(0, len(said), most):
                text, spans = "", []
                for s in said[part : part + most]:
                    role = None if s[2] else s[3]
                    kind = role if role == "system" else "user" if role is None else f"user name={role}"
                    text += "<|im_start|>" + ("assistant" if role == speaker else kind) + "\n"
                    start = len(text)
                    text += s[5] + "<|im_end|>\n"
                    spans += [(start, len(text))] * (role == speaker)
                out[conv, speaker, part // most] = text, spans
    return out


def test_matches_plain_rendering(spark):
    for most in (256, 4):
        got = rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA), most).collect()
        found = {(r.conv_id, r.speaker, r.part): (r.text, [(s.start, s.end) for s in r.learned]) for r in got}
        assert len(got) == len(found)
        assert found == plain(TURNS, most)


def test_main_path_runs_no_python(spark):
    plan = rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA).coalesce(1))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text and "Pandas" not in text


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
