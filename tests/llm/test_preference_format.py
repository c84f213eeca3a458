from swapkit.llm.preference_format import TURN_END, TURN_START, conversations_from_turns, format_preferences


def render(turns):
    return "".join(f"{TURN_START}{role or ''}\n{text or ''}{TURN_END}\n" for role, text in turns)


def test_common_turns_are_written_once(spark):
    # Made-up conversations.
    hello, answer, other = ("user", "hello 😀"), ("assistant", "hi"), ("assistant", "go away")
    pairs = {
        1: ([hello, answer], [hello, other]),
        2: ([hello, answer], [hello, answer]),
        3: ([hello, answer, hello, answer], [hello, answer]),
        4: ([], []),
        5: ([(None, None), other], [(None, None), answer, hello]),
        6: ([answer], [hello]),
    }
    rows = [(i, *pair) for i, pair in pairs.items()]
    side = "array<struct<role:string,text:string>>"
    found = format_preferences(spark.createDataFrame(rows, f"conv_id long, chosen {side}, rejected {side}")).collect()
    assert [r.prompt_turns for r in found] == [1, 2, 2, 0, 1, 0]
    for r in found:
        for column, turns in zip(("chosen", "rejected"), pairs[r.conv_id]):
            assert r.prompt + r[column] == render(turns)
            trained = [r[column].encode("utf-32-le")[4 * x.start : 4 * x.end].decode("utf-32-le") for x in r[f"{column}_trained"]]
            assert trained == [f"{text}{TURN_END}" for role, text in turns[r.prompt_turns :] if role == "assistant"]


def test_turns_are_put_in_order(spark):
    turns = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, None, None), (2, 0, "user", None)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations_from_turns(df).collect()}
    assert found == {1: [("user", "a"), (None, None), ("assistant", "c")], 2: [("user", None)]}
    assert conversations_from_turns(df.limit(0)).isEmpty()
