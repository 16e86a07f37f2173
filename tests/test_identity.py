import random

from creditmart.operators import identity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_groups_equal_those_of_comparing_all_pairs(spark, monkeypatch):
    """Invented people; many share one made-up number, so that their names decide."""
    rng = random.Random(3)
    rows = []
    for i in range(220):
        name = "".join(rng.choices("abcé", k=rng.randint(2, 5))).capitalize()
        number = "000-00-0000" if i % 3 else f"{rng.randrange(3):03d}-00-{rng.randrange(4):04d}"
        rows.append((f"C{i:03d}", name if i % 20 else None, number if i % 17 else None))
    rows += [("D1", "Ann  Lee ", "123-45-6789"), ("D2", "ann lee", "123-45-6780"), ("D3", "an lee", "123-45-6770"), ("D4", "Ann Lee", "123-45-6999")]
    people = {key: (" ".join(name.split()).lower(), number) for key, name, number in rows if name and number}
    groups = {key: {key} for key in people}
    for a in people:
        for b in people:
            if a < b and groups[a] is not groups[b] and all(edits(x, y) <= 1 for x, y in zip(people[a], people[b])):
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    expected = {(key, min(group), len(group)) for key, group in groups.items() if len(group) > 1}
    assert len({person for _, person, _ in expected}) > 3
    records = spark.createDataFrame(rows, "Customer_ID string, Name string, SSN string")
    for largest in (50, 2):
        monkeypatch.setattr(identity, "MAX_BLOCK", largest)
        assert {tuple(r) for r in identity.identity_groups(records).collect()} == expected


def test_records_take_the_greatest_well_formed_number(spark):
    rows = [("C", "A", "999-99-99999"), ("C", "B", "123-45-6789"), ("C", None, "#F%$D@*&8"), ("C", "B", "123-45-6789"), ("D", None, None)]
    found = identity.customer_records(spark.createDataFrame(rows, "Customer_ID string, Name string, SSN string")).collect()
    assert {tuple(r) for r in found} == {("C", "B", "123-45-6789"), ("D", None, None)}
