from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex

from lodgemart.llm.pretokens import BYTE_LEVEL_PATTERN, Pretokenizer

# One or two samples of each character class that the byte-level pattern or the vectorized splitter distinguishes.
CHAR_CLASS_SAMPLES = " \n\xa0\u2003'sZé7[\x7f"


def split(pattern, texts):
    unique_pretokens, indices, offsets = Pretokenizer(pattern)(
        pa.array(texts, pa.string())
    )
    assert len(set(unique_pretokens)) == len(unique_pretokens)
    return [
        [unique_pretokens[index] for index in indices[start:stop]]
        for start, stop in pairwise(offsets)
    ]


@pytest.mark.parametrize("pattern", [BYTE_LEVEL_PATTERN, r"\S{1,2} ?"])
def test_pretokenizer_matches_regex_on_all_short_texts(pattern):
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product(CHAR_CLASS_SAMPLES, repeat=length)
    ]
    assert split(pattern, texts) == list(map(regex.compile(pattern).findall, texts))


@pytest.mark.parametrize("texts", [[], [""], ["", ""]])
def test_empty_texts_have_no_pretokens(texts):
    assert split(BYTE_LEVEL_PATTERN, texts) == [[]] * len(texts)
