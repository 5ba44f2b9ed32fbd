import random

import pytest

SYLLABLES = {
    "en": "the and ing tion er ou st ha wh ble of that".split(),
    "de": "der und ung sch keit ein ich ver heit pf zu auf".split(),
    "es": "que los ado ción mente para una ñar del ga llo ez".split(),
}


def prose(rng: random.Random, lang: str, words: int) -> str:
    """Invented words of a language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def make_documents() -> list[tuple]:
    """Invented documents: prose, exact and near copies, and odd rows."""
    rng = random.Random(7)
    rows = []
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, prose(rng, lang, rng.choice([3, 20, 80, 300])), lang, f"src{i % 5}"))
    for i in range(60):  # a hot group of copies, spread over sources
        rows.append((1000 + i, rows[3][1], rows[3][2], f"src{i % 3}"))
    for i in range(20):  # one word of a long text changed
        words = rows[5 + i][1].split() + prose(rng, "en", 400).split()
        rows.append((2000 + 2 * i, " ".join(words), "en", "src0"))
        words[i] = "changed"
        rows.append((2001 + 2 * i, " ".join(words), "en", "src0"))
    rows += [
        (3000, None, "en", "src0"),
        (3001, "", None, None),
        (3002, " \t\n", "en", None),
        (3003, "12 34 !?", "de", "src1"),
        (3004, "word", None, "src9"),
        (3005, prose(rng, "de", 9000), "de", "src1"),
        (3006, "ÄÖÜ ẞ İ ſ K 😀 \x85 \xa0x", "de", "Src"),
        (3007, "only three words", "en", "src1"),
        (3007, "only three words", "en", "src1"),
        (3007, "same id but another text", "en", "src1"),
        (None, "no id here at all", "en", "src2"),
        (None, "no id here at all", "en", "src2"),
    ]
    return rows


DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def rows():
    return make_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """With extra columns whose names operators use themselves."""
    clash = "row struct<id:int>, id int, size string, text_hash int, slot int, copies int, full string, placed int, language int, figures int, survives int, tags map<string,int>"
    more = (None, 1, "x", None, 2, 3, "y", 4, 5, 6, 7, {"a": 1})
    return spark.createDataFrame([(*r, *more) for r in rows], f"{DOCUMENTS}, {clash}").repartition(5, "doc_id", "text")


@pytest.fixture(scope="session")
def folder(docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs.write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="session")
def empty_folder(docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    docs.limit(0).write.parquet(f"{path}/documents.parquet")
    docs.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    docs.sparkSession.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return str(path)
