"""Themes planted in made-up comments are found again."""

import random

from swapkit.operators.themes import discover_themes
from swapkit.plans import tickets


def test_planted_themes(spark):
    draw = random.Random(1)
    planted = {"bill": ["refund invoice charged", "wallet topup failed"], "app": ["login otp screen", "map location wrong", "crash update frozen"]}
    rows = []
    for group, themes in planted.items():
        for i, theme in enumerate(themes):
            for _ in range(40 * (i + 1)):
                words = draw.sample(theme.split(), 2) + draw.choices(["please", "again", "today", "rider"], k=2)
                rows.append((len(rows), group, " ".join(words)))
    rows += [(len(rows), "bill", None), (len(rows) + 1, "app", ""), (len(rows) + 2, None, "login"), (len(rows) + 3, "odd", "??")]
    df = spark.createDataFrame(rows, "id long, grp string, note string")
    found = discover_themes(df, "id", "grp", "note", n_themes=3, stop_words=("please", "again", "today", "rider")).collect()
    for theme, n in (("login otp screen", 40), ("map location wrong", 80), ("crash update frozen", 120)):
        match = [r for r in found if r.grp == "app" and set(r.words.split()) == set(theme.split())]
        assert len(match) == 1 and match[0].n_texts == n and match[0].cohesion > 1
    assert [(r.theme_no, r.n_texts) for r in found if r.grp == "app"] == [(0, 1), (1, 120), (2, 80), (3, 40)]
    assert [(r.theme_no, r.n_texts, r.share_of_group) for r in found if r.grp == "odd"] == [(0, 1, 1.0)]
    assert discover_themes(df.limit(0), "id", "grp", "note").isEmpty()


def test_every_commented_ticket_has_one_theme(spark, odd):
    found = tickets.ticket_theme_discovery(spark, odd).collect()
    known = spark.read.parquet(f"{odd}/support_tickets.parquet").where("rider_comment IS NOT NULL").groupBy("category").count()
    sums = {}
    for r in found:
        sums[r.category] = sums.get(r.category, 0) + r.n_tickets
    assert sums == {r.category: r["count"] for r in known.collect()}
