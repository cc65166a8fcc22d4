import os

import pytest

from starpulse.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="starpulse-tests")
    yield session
    session.stop()


TABLES = [
    "trending_observations", "crawler_messages", "api_raw_details", "search_pages", "detail_responses",
    "language_categories", "crawler_config", "config_updates",
]


@pytest.fixture(scope="session")
def odd_without_ties(data_dir, tmp_path_factory):
    """The odd table set minus deliveries that tie on (record_id, _insert_time, stars) but differ elsewhere.

    Deduplication may keep any of such rows, so exact comparisons use this
    copy; nulls, exact repeats and repeated keys with different times stay.
    """
    import shutil

    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    src = f"{data_dir}/odd"
    dest = tmp_path_factory.mktemp("odd_without_ties")
    for t in TABLES[1:]:
        shutil.copyfile(f"{src}/{t}.parquet", dest / f"{t}.parquet")
    table = pq.read_table(f"{src}/trending_observations.parquet")
    pdf = table.to_pandas()
    content = pdf.astype({"topics": "object"}).copy()
    content["topics"] = content["topics"].map(lambda v: None if v is None else tuple(v))
    sig = pd.util.hash_pandas_object(content.astype(str), index=False)
    keys = ["record_id", "_insert_time", "stars"]
    first_sig = sig.groupby([pdf[k].astype(str) for k in keys]).transform("first")
    keep = (sig == first_sig).to_numpy()
    pq.write_table(table.filter(pa.array(keep)), dest / "trending_observations.parquet")
    return str(dest)
