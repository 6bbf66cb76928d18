import random
import re
import time

import pytest

from pingwise.llm.personal_data import KINDS, Rewritten, all_spans, find_personal_data, passes_luhn, pattern_spans

#: The patterns as a plain search would state them.
PLAIN = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
         (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
         (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m.group())) <= 19 and passes_luhn(re.sub("[^0-9]", "", m.group()))),
         (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15)]


def found(text):
    return [(KINDS[kind], text[start:end]) for start, kind, end in all_spans(text)]


def test_patterns_equal_a_plain_search():
    rng = random.Random(3)
    parts = ["@", ".", "..", "+", "-", " ", "a", "B9", "x@y.de", "255", "256", "0007", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999", "é", "(", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        want = sorted((m.start(), k, m.end()) for k, (p, valid) in enumerate(PLAIN) for m in re.finditer(p, text) if valid(m))
        assert pattern_spans(text) == want, text


@pytest.mark.parametrize("text, kind, span", [
    # all persons, numbers and addresses are invented for the test
    ("write to jane.roe [at] example [dot] org today", "email", "jane.roe [at] example [dot] org"),
    ("write to jane dot roe at example dot org today", "email", "jane dot roe at example dot org"),
    ("schreib an jane(ät)example(punkt)de heute", "email", "jane(ät)example(punkt)de"),
    ("mail jаne@exаmple.com soon", "email", "jаne@exаmple.com"),  # two Cyrillic letters
    ("mail ja​ne＠example.com soon", "email", "ja​ne＠example.com"),
    ("call plus four nine one five one two three four five six now", "phone", "plus four nine one five one two three four five six"),
    ("call +1 five five five 010 9999 now", "phone", "+1 five five five 010 9999"),
    ("host one nine two dot one six eight dot one dot seven is up", "ip", "one nine two dot one six eight dot one dot seven"),
    ("card ４１１１–１１１１–１１１１–１１１１ ends", "card", "４１１１–１１１１–１１１１–１１１１"),
])
def test_disguised_identifiers_keep_their_place(text, kind, span):
    assert (kind, span) in found(text)


def test_ordinary_text_stays_clean():
    for text in ["[at] [dot] [at] at example dot com", "We met at noon. One two three, go!", "look at this dot here", "at example.com you find (at) last [dot]", "f(at) = 1 <at> 2",
                 "Élan vital, naïve façade — 12,5 %", "nine dot eight", "version 1.2.3.400 of plus one"]:
        assert found(text) == []


def test_spans_map_back_through_edits():
    text = Rewritten("0123456789", [(2, 4, "xyz"), (5, 6, ""), (9, 10, "!")])
    assert text.text == "01xyz4678!"
    assert text.source(0, 2) == (0, 2) and text.source(3, 4) == (2, 4) and text.source(5, 7) == (4, 7) and text.source(8, 10) == (8, 10)


@pytest.mark.parametrize("part", ["a", "1", ".", "1.", " ", "+1 ", "@", "a@", "one ", " dot a", " at a", "[ ", "é​", "1-"])
def test_long_texts_take_time_in_proportion(part):
    began = time.monotonic()
    all_spans(part * (2_000_000 // len(part)))
    assert time.monotonic() - began < 20


def test_odd_documents_and_an_empty_table(odd_docs, no_docs):
    got = find_personal_data(odd_docs).collect()
    assert len(got) == odd_docs.count() and all(r["spans"] == r["pattern_spans"] == [] for r in got) and "extra" in got[0]
    assert find_personal_data(no_docs).count() == 0
