import hashlib
import itertools
import re

from shelfcast.llm import conversations as cv

SCHEMA = "conv_id long, turn long, role string, text string"
GRAMMAR = re.compile(r"(s?(ua)+)?")


def best_by_trial(rows):
    """Least (cost, audit) and its rows over all edits with at most one insertion between rows; rows: (role, text, fault)."""
    found = []
    for edits in itertools.product("KUAD", repeat=len(rows)):
        for gaps in itertools.product(("", "u", "a"), repeat=len(rows) + 1):
            cost, audit, out = 0, "", []
            for gap, edit, (role, text, fault) in zip(gaps, (*edits, ""), [*rows, ("", "", "")]):
                if gap:
                    cost, audit, out = cost + 5, audit + "I", out + [({"u": "user", "a": "assistant"}[gap], "")]
                if edit == "D":
                    cost, audit = cost + 2, audit + "D"
                elif edit:
                    cost += (edit != "K") + {"truncated": 5, "": 0}.get(fault, 99)
                    audit += "K" if edit == "K" else "R"
                    out.append(({"K": role, "U": "user", "A": "assistant"}[edit], text))
            if GRAMMAR.fullmatch("".join(role[:1] for role, _ in out)):
                found.append((cost, audit, out))
    return min(found)


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def test_repairs_equal_trial_of_all_edits(spark):
    # Made-up chat turns: all short role sequences, with some texts blank, repeated or broken off.
    texts = ["Hi.", "Well?", "", "broken off", "Hi.", "So!\n "]
    chats = []
    for n in range(1, 5):
        for k, roles in enumerate(itertools.product(["system", "user", "assistant", "tool"], repeat=n)):
            if n < 4 or k % 16 == 0:
                chats.append([(role, texts[(k + i * (1 + k % 3)) % 6]) for i, role in enumerate(roles)])
    frame = spark.createDataFrame([(c, t, *row, "x") for c, chat in enumerate(chats) for t, row in enumerate(chat)], SCHEMA + ", audit string")
    got = {r.conv_id: r for r in cv.repair_report(frame.repartition(3)).collect()}
    edited = {}
    for r in cv.repair(frame).orderBy("conv_id", "place").collect():
        edited.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, chat in enumerate(chats):
        fault = faults(chat)
        cost, audit, rows = best_by_trial([(*row, f) for row, f in zip(chat, fault)])
        r = got[c]
        assert (r.cost, r.audit) == (cost, audit), chat
        assert edited.get(c, []) == rows
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in rows).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
        initials = [role[0] for role, _ in chat]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and r.gaps == 0


def test_nulls_gaps_repeated_rows_and_none(spark):
    rows = [(1, None, None, None), (1, 9, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (1, 5, "user", "No."),
            (None, None, "user", "A."), (None, None, "assistant", "B.")]
    got = {r.conv_id: r for r in cv.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:8] == (3, 1, 1, 0, 3, 7, "DDDKR")
    # Without turns the order is that of the roles: assistant before user.
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 2, "RR")
    assert cv.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation_equals_a_full_table():
    # Made-up codes of 3,000 rows, solved once more with whole audits kept for every state.
    codes = bytes((i * i * 7 + i // 5) % 16 for i in range(3000))
    best = {0: (0, "")}
    for code in codes:
        found = {}
        for s, t, price, letters in cv.STEPS[code]:
            if s in best and "I" not in letters:
                way = (best[s][0] + price, best[s][1] + letters)
                found[t] = min(found.get(t, way), way)
        best = found
    assert cv.cheapest_edits(codes) == min(best[s] for s in (0, 3) if s in best)
