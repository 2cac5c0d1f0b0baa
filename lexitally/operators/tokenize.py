"""From rows of text to rows of words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import words


def as_corpus(table: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """Give any table's document key and text column the names that the operators expect."""
    return table.withColumns({"doc": F.col(doc), "text": F.col(text)})


def drop_null_docs(corpus: DataFrame) -> DataFrame:
    """The rows that belong to a document, which are those with a `doc`."""
    return corpus.filter(F.col("doc").isNotNull())


def get_document_names(corpus: DataFrame) -> DataFrame:
    """One row (doc) per document, wordless ones included."""
    return drop_null_docs(corpus).select("doc").distinct()


def tokens(lines: DataFrame, *keep: Column | str) -> DataFrame:
    """One row (word, *keep) per occurrence of a word."""
    return lines.select(F.explode(words("text")).alias("word"), *keep)


def count_tokens(lines: DataFrame) -> int:
    """The number of all occurrences of words, which no index has more entries than."""
    return lines.agg(F.sum(F.size(words("text")))).first()[0] or 0


def word_doc_pairs(corpus: DataFrame) -> DataFrame:
    """One row (word, doc) per occurrence of a word in a document, repeats included."""
    return tokens(drop_null_docs(corpus), "doc")


def tokenize_with_context(lines: DataFrame, *keep: str) -> DataFrame:
    """One row (*keep, line_words, pos, word) per occurrence; `pos` indexes `line_words` from 0.

    Generated code shares one array among a line's rows. Take what is needed from it before the
    next shuffle, which would copy it for every row.
    """
    split = lines.select(*keep, words("text").alias("line_words"))
    # A plain explode makes the optimizer infer a size filter that splits the text a second time.
    placed = split.select("*", F.posexplode_outer("line_words").alias("pos", "word"))
    return placed.filter(F.col("word").isNotNull())


def get_word_list_entries(
    word_lists: DataFrame, list_name: str | None = None
) -> DataFrame:
    """The distinct non-null entries (word) of one named word list, or of all lists."""
    if list_name is not None:
        word_lists = word_lists.filter(F.col("list_name") == list_name)
    return word_lists.select("word").filter(F.col("word").isNotNull()).distinct()
