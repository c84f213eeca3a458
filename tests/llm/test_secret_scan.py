import random
import re

from swapkit.llm.secret_scan import find_secrets, learn_formats

#: The fixed patterns, stated plainly: pattern, group whose length counts, least length.
PLAIN = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def expected(text):
    return sorted(
        (m.start(), m.end(), kind)
        for kind, (pattern, group, least) in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    )


def made_up_texts():
    """Prose with credentials that are made up for this test."""
    draw = random.Random(4)
    some = lambda chars, n: "".join(draw.choices(chars, k=n))
    upper, digits, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "abcdefghijklmnopqrstuvwxyz"
    texts = [None, "", "password: x", "toKen=abcdefgh", "PASSWORD = 'token=secret:abcdef'", "é😀 api_key:\"" + some(lower + digits, 30)]
    for _ in range(300):
        parts = draw.choices(
            [
                "word", "the", "…", "passwd:", "secret", "= ",
                "api" + draw.choice(["_", ""]) + "KEY=" + some(lower + digits + upper, draw.randrange(4, 40)),
                "AKIA" + some(upper + digits, draw.randrange(10, 20)),
                some("0123456789abcdef", draw.randrange(20, 44)),
            ],
            k=draw.randrange(12),
        )
        texts.append(" ".join(parts))
    return texts


def test_fixed_spans(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: [(x.start, x.end, x.kind) for x in r.found] for r in find_secrets(docs, learn_formats(docs)).collect()}
    for i, text in enumerate(texts):
        assert sorted(x for x in found[i] if x[2] != "format") == expected(text)


def test_learned_format_finds_what_no_pattern_names(spark):
    draw = random.Random(6)
    key = lambda: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    rows = [(i, f"secret={key()}") for i in range(300)]
    rows += [(300 + i, f"see chapter-of-the-long-report-{i} for more") for i in range(300)]
    formats = learn_formats(spark.createDataFrame(rows, "doc_id long, text string"))
    unseen = [(i, f"use {key()} here") for i in range(50)] + [(50 + i, f"in part-of-the-other-report-{i} too") for i in range(50)]
    found = find_secrets(spark.createDataFrame(unseen, "doc_id long, text string"), formats).collect()
    assert sum(len(r.found) == 1 for r in found if r.doc_id < 50) >= 45
    assert sum(len(r.found) for r in found if r.doc_id >= 50) <= 2


def test_learned_format_finds_keys_without_a_digit(spark):
    # All keys are made up for this test.
    draw = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda chars: "".join(draw.choices(chars, k=20))
    word = lambda: "".join(draw.choices(letters[26:], k=draw.randrange(16, 24)))
    rows = [(i, f"secret={key(letters + '0123456789')}") for i in range(300)] + [(300 + i, f"a {word()} b") for i in range(300)]
    formats = learn_formats(spark.createDataFrame(rows, "doc_id long, text string"))
    unseen = [(i, f"use {key(letters)} here") for i in range(50)] + [(50 + i, f"the {word()} too") for i in range(50)]
    found = find_secrets(spark.createDataFrame(unseen, "doc_id long, text string"), formats).collect()
    assert sum(len(r.found) == 1 for r in found if r.doc_id < 50) >= 45
    assert not any(r.found for r in found if r.doc_id >= 50)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs, learn_formats(docs)).isEmpty()
