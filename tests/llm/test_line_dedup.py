from collections import Counter

from sprocket.llm.line_dedup import drop_repeated_lines
from sprocket.sources import read_table

def dedup(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {(r.doc_id, r.text, r.dropped_lines) for r in drop_repeated_lines(df, **options).collect()}


def test_later_runs_go_and_short_repeats_stay(spark):
    rows = [(1, "a b c d\nx y z w\nq"), (2, "foo\na b c d\n\n x y z w \nbar\nq"), (3, "x y z\nother"), (4, "x y z\nmore")]
    assert dedup(spark, rows, min_words=4, sure_words=6) == {rows[0] + (0,), (2, "foo\nbar\nq", 3), rows[2] + (0,), rows[3] + (0,)}


def test_repeats_within_a_text_and_odd_rows(spark):
    line = "k l m n o"
    rows = [(1, None), (2, ""), (3, f"{line}\n{line}\n{line}"), (3, f"{line}\n{line}\n{line}"), (None, "p q r s t")]
    assert dedup(spark, rows, min_words=4, sure_words=6) == {(1, None, 0), (2, "", 0), (3, line, 2), (None, "p q r s t", 0)}
    assert dedup(spark, []) == set()


def test_every_long_passage_is_found_wherever_it_stands(spark):
    words = lambda n, k: " ".join(f"w{n}x{i}" for i in range(k))
    passage = "\n".join(words(n, 9) for n in range(7))
    rows = [(i, "\n".join([*(words(f"{i}a{j}", 3 + j) for j in range(i)), passage, words(f"{i}b", 5)])) for i in range(12)]
    found = dedup(spark, rows)
    assert sum(text.count(passage) for _, text, _ in found) == 1 and sorted(n for *_, n in found) == [0] + [7] * 11


def test_passages_inside_lines_go_to_the_word(spark):
    words = lambda name, k: " ".join(f"{name}{i}" for i in range(k))
    passage = words("p", 50)
    rows = [(0, f"{words('a', 9)} {passage} {words('b', 9)}"), (1, f"c d {passage} e f\ng"), (2, f"h\n{passage.replace(' p30 ', chr(10) + 'p30 ')} i"), (3, f"j {passage}")]
    assert dedup(spark, rows) == {rows[0] + (0,), (1, "c d e f\ng", 0), (2, "h\ni", 1), (3, "j", 0)}


def test_the_same_word_again_and_again_stays_once(spark):
    rows = [(i, f"x{i} " + "same " * 60 + f"y{i}") for i in range(3)] + [(9, "other " * 60)]
    assert {(i, " ".join(text.split())) for i, text, _ in dedup(spark, rows)} == {(0, "x0 same y0"), (1, "x1 y1"), (2, "x2 y2"), (9, "other")}


def runs(text, size):
    words = (text or "").split()
    return [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]


def test_whole_tables_against_plain_counting(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = read_table(spark, folder, "documents")
        before, after = ({r.doc_id: r.text for r in df.select("doc_id", "text").distinct().collect()} for df in (docs, drop_repeated_lines(docs)))
        again = Counter(run for text in after.values() for run in runs(text, 50))
        assert before.keys() == after.keys() and not [run for run, n in again.items() if n > 1]
        # Texts without a run that occurs twice stay as they are, and no word is lost from the corpus.
        short = Counter(run for text in before.values() for run in runs(text, 25))
        alone = [i for i, text in before.items() if all(short[run] == 1 for run in runs(text, 25))]
        assert alone and all(before[i] == after[i] for i in alone)
        assert {w for text in before.values() for w in (text or "").split()} == {w for text in after.values() for w in (text or "").split()}
