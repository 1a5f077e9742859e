from edgeflow.operators import tokens as tk

# Lines made up for the test, with the token lists a JDK split on " " yields.
TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("A a.", ["A", "a."]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("1,2", ["1,2"]),
    ("lo\r", ["lo\r"]),
    ("é é", ["é", "é"]),
]


def test_tokenize_cases(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)], "post_id long, line string")
    got = {}
    for r in tk.tokenize(lines, ("post_id",)).collect():
        got.setdefault(r.post_id, []).append(r.token)
    for i, (line, expected) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == sorted(expected), repr(line)


def test_counts_and_totals(spark):
    lines = spark.createDataFrame([(1, 7, "a b a"), (2, 7, ""), (3, 8, "b  "), (4, 8, "   ")], "post_id long, author_id long, line string")
    assert {(r.token, r.n) for r in tk.token_count(lines).collect()} == {("a", 2), ("b", 2), ("", 1)}
    row = tk.distinct_token_count(lines).first()
    assert (row.lines, row.tokens, row.distinct_tokens) == (4, 5, 3)
    per_author = {(r.author_id, r.token, r.n) for r in tk.token_count_per_author(lines).collect()}
    assert per_author == {(7, "a", 2), (7, "b", 1), (7, "", 1), (8, "b", 1)}
    top = [(r.rank, r.token, r.n) for r in tk.top_tokens(lines, 2).collect()]
    assert top == [(1, "a", 2), (2, "b", 2)]


def test_frequent_tokens_are_exact_shares(spark):
    text = ["lo"] * 50 + ["x"] * 30 + [f"w{i}" for i in range(20)]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "post_id long, line string")
    got = {r.token: r.share for r in tk.frequent_tokens(lines, 0.1).collect()}
    assert got == {"lo": 0.5, "x": 0.3}
