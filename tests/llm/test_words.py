import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starflow.llm.tasks import slice_by_size, rebatch_by_key
from starflow.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab\x00é \n", max_size=60),
        min_size=1,
    )
)
@settings(deadline=None)
def test_word_splitting_and_hashing(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    distinct, indices = words.distinct()
    assert distinct.take(indices).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(Words(pa.array(variants)).hashes().tolist())) == 41


def test_slices_are_bounded_and_cover_all_texts():
    texts = pa.array(["x" * 30, None, "y" * 500, *["z" * 10] * 40])
    chunks = [texts[chunk].to_pylist() for chunk in slice_by_size(texts, 100)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) < 100 for chunk in chunks)


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1], [1, 2, 3], [3], [4], [5, 5])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1, 1, 2], [3, 3], [4], [5, 5]]
