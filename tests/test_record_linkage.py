"""Links by name, class and school on persons made up for the test."""

from __future__ import annotations

import random

from schoolyard.plans.record_linkage import link_by_name

SCHEMA = "id string, first_name string, last_name string, class string, school string"


def test_damaged_names_are_linked_and_twins_are_not(spark):
    rng = random.Random(7)
    first, last = ["Anna", "Annika", "Bo", "Carl", "Dora", "Eva", "Fia", "Gun"], ["Berg", "Bergman", "Dahl", "Ek", "Falk", "Gran", "Holm", "Lind"]
    persons = [(str(i), rng.choice(first), rng.choice(last) + rng.choice(["", "sson", "ström"]), f"{rng.randrange(1, 10)}{rng.choice('AB')}",
                rng.choice(["Norr", "Söder"])) for i in range(700)]
    alike = lambda p: sum(q[1:] == p[1:] for q in persons)
    cards = []
    for i, (number, f, l, c, s) in enumerate(persons):
        f, l = f.upper(), l.upper()
        cards.append([(number, f[:-1], l, c, s), (number, f, l[1] + l[0] + l[2:], c, s), (number, f, l, None, s), (number, f, l, c, None), (number, l, f, c, s),
                      (number, f, l, c, s + " ")][i % 6])
    cards += [("stranger", "XERXES", "YNGVE", "9A", "Norr"), ("blank", None, None, None, None)]
    got = {r.card_id: r for r in link_by_name(spark.createDataFrame(cards, SCHEMA), spark.createDataFrame(persons, SCHEMA)).collect()}
    assert len(got) == len(cards)
    assert got["stranger"].person_source_id is None and got["blank"].match_probability is None
    links = [(i, r.person_source_id) for i, r in got.items() if r.person_source_id]
    assert sum(a == b for a, b in links) >= 0.95 * len(links) and len(links) >= 0.7 * len(persons)
    assert all(got[p[0]].person_source_id is None for i, p in enumerate(persons) if i % 6 == 5 and alike(p) > 1)
    assert all(0 < r.match_probability <= 1 for r in got.values() if r.person_source_id)
