import random
import re
from itertools import product

from lakeforge.llm import chat


def cheapest(roles):
    """Least cost over all state sequences."""
    return min(sum(chat.STEPS[r, a, b][0] for r, a, b in zip(roles, (0, *s), s)) + chat.closing(s[-1])
               for s in product(range(1, 4), repeat=len(roles)))


def test_cost_is_the_least_of_all_repairs():
    rng = random.Random(1)
    for _ in range(150):
        roles = [rng.randrange(4) for _ in range(rng.randrange(1, 6))]
        first, last = chat.route([[chat.costs(roles, a)[-1] for a in range(4)]])
        assert chat.render([(chat.ROLES[r], "x") for r in roles], first, last, True)[1] == cheapest(roles)


def legal(text):
    roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
    roles = roles[1:] if roles[0] == "system" else roles
    return len(roles) % 2 == 0 and roles == ["user", "assistant"] * (len(roles) // 2)


def whole(rows):
    """Chat and cost of every conversation, its parts joined."""
    chats = {}
    for r in sorted(rows, key=lambda r: r.part):
        text, cost = chats.get(r.conv_id, ("", 0))
        chats[r.conv_id] = text + r.chat, cost + r.cost
    return chats


def test_repairs(spark):
    # Made-up turns for the test.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
            (2, 1, "Human", "b"), (2, 0, "human", "a"), (2, 2, "gpt", "c <|im_end|>"),
            (3, 0, "assistant", "only"), (4, 0, None, None), (None, None, "system", "s"), (None, 0, "user", "u"),
            (5, 0, "user", "same"), (5, 0, "user", "same")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, part int")
    got = whole(chat.format_chats(turns).collect())
    assert len(got) == 6 and all(legal(text) for text, _ in got.values())
    assert got[1][1] == 0
    assert got[1][0] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert got[2][0] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc <| im_end|><|im_end|>\n"
    assert "user\nsame\nsame" in got[5][0]
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_long_conversation_in_parts_equals_the_whole(spark):
    rng = random.Random(2)
    rows = [(7, i, rng.choice(["user", "assistant", "system", "?"]), f"t{i}") for i in range(400)]
    turns = spark.createDataFrame(rows + [(8, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    parts = sorted((r.part, r.chat, r.cost) for r in chat.format_chats(turns).collect() if r.conv_id == 7)
    assert len(parts) > 1
    roles = [chat.role_number(r) for _, _, r, _ in rows]
    first, last = chat.route([[chat.costs(roles, a)[-1] for a in range(4)]])
    together, cost = chat.render([(r, t) for _, _, r, t in rows], first, last, True)
    assert sum(c for _, _, c in parts) == cost
    joined = "".join(c for _, c, _ in parts)
    assert legal(joined) and legal(together)
    assert re.findall(r"t\d+", joined) == [f"t{i}" for i in range(400)]
