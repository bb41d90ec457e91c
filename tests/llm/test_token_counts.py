import numpy as np
import pytest
from pyspark.errors import PythonException

from flagfall.llm.token_counts import count_tokens, list_token_files
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

# Adjacent tokens 0x0100 and 0x0001 also contain this separator's bytes, but not aligned to a token boundary.
SEPARATOR = 0x0101
# File name -> (document lengths, length of the unterminated trailing document).
FILES = {
    "plain.bin": ([3, 1, 4, 1, 5, 9, 2, 6], 0),
    "sub folder/empty documents 100%.bin": ([0, 0, 7, 0], 0),
    "long.bin": ([2, 150, 6], 41),
    "no separator.bin": ([], 20),
    "nothing.bin": ([], 0),
}


def write_files(folder, dtype: str) -> list[tuple]:
    expected = []
    for name, (lengths, tail_length) in FILES.items():
        tokens = []
        for ordinal, length in enumerate(
            [*lengths, tail_length] if tail_length else lengths
        ):
            is_terminated = ordinal < len(lengths)
            expected.append(
                (name.rpartition("/")[2], ordinal, len(tokens), length, is_terminated)
            )
            tokens += ([0x0100, 0x0001] * length)[:length] + [SEPARATOR] * is_terminated
        (folder / name).parent.mkdir(exist_ok=True)
        np.array(tokens, dtype).tofile(folder / name)
    return expected


def collect_with_file_names(counts_df):
    return [(row.path.rpartition("/")[2], *row[1:]) for row in counts_df.collect()]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 4), (">u4", 7), ("<i4", 1 << 21)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    expected = write_files(tmp_path, dtype)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)),
        SEPARATOR,
        dtype=dtype,
        block_tokens=block_tokens,
    )
    assert_same_rows(collect_with_file_names(counts_df), expected)


def test_handles_nulls_duplicates_and_column_name_collisions_in_file_list(
    spark, tmp_path
):
    expected = write_files(tmp_path, "<u2")
    rows = [
        (str(path), path.stat().st_size) for path in tmp_path.rglob("*.bin")
    ] * 2 + [(None, 4), ("lost", None)]
    files_df = with_clashing_columns(
        spark.createDataFrame(rows, "path string, length int")
    )
    assert_same_rows(
        collect_with_file_names(count_tokens(files_df, SEPARATOR, block_tokens=16)),
        expected,
    )
    assert count_tokens(files_df.limit(0), SEPARATOR).isEmpty()


def test_raises_on_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="cut short"):
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR)


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="can't be 100257"):
        count_tokens(list_token_files(spark, str(tmp_path)), 100_257)
