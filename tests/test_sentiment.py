import pyarrow as pa
from halyard.plans.sentiment import stem_words


def test_stems_stay_in_arrow():
    posts = pa.array([["skipped"], ["loved", "films"], [], ["loving"]], pa.list_(pa.string()))
    assert stem_words.func(posts[1:]).to_pylist() == [["love", "film"], [], ["love"]]
