import os
import tempfile

from compare import rows
from fixtures import landed
from pricelake.sources.jdbc import append_jdbc, read_jdbc

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_round_trip(spark):
    # An embedded database inside this process; nothing listens on a port.
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/warehouse;create=true"
    bronze = landed(spark).select("ingest_seq", "batch_id", "commodity_name", "price_usd", "timestamp", "source")
    append_jdbc(bronze, url, "BRONZE", DERBY)
    append_jdbc(bronze.where("ingest_seq > 10"), url, "BRONZE", DERBY)
    back = read_jdbc(spark, url, "BRONZE", "ingest_seq", partitions=3, properties=DERBY)
    assert back.rdd.getNumPartitions() == 3
    assert rows(back.collect()) == rows(bronze.collect() + bronze.where("ingest_seq > 10").collect())
