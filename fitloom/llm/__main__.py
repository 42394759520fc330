"""Run a corpus job from the command line: ``python -m fitloom.llm JOB --data-dir FOLDER [options]``."""

from fitloom.cli import main
from fitloom.llm import (
    chat,
    embedding_dedup,
    lexical_search,
    licences,
    mixing,
    neighbours,
    pieces,
    pivot_search,
    quality,
    sharding,
    simhash,
    spelling,
    warc,
)

CLEANING_MODULES = (warc, quality, licences, simhash, embedding_dedup, spelling)
SEARCH_MODULES = (lexical_search, neighbours, pivot_search)
PACKAGING_MODULES = (mixing, chat, pieces, sharding)

if __name__ == "__main__":
    main(modules=CLEANING_MODULES + SEARCH_MODULES + PACKAGING_MODULES)
