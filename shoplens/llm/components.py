"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.locations import shared_work_dir

# Links or nodes in one file of a round.
FILE_LINKS = 100_000


def contract_links(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``(node, root)``.

    ``links`` has the columns ``a`` and ``b``; nodes should be hashes, so that their order is
    random. In each round every node moves to its smallest neighbour and the links follow,
    which removes a constant share of the remaining nodes. Only joins and partial
    aggregations are used: no component is ever gathered in one place. Each round is
    written with ``checkpoint()``, so a lost executor repeats one round at most. The rounds
    are written in files of about ``FILE_LINKS`` links, not one for each shuffle partition.
    """
    shared_work_dir(links.sparkSession)
    links = links.where("a != b").distinct().checkpoint()
    roots = None
    while count := links.count():
        links_files, nodes_files = count // FILE_LINKS + 1, 2 * count // FILE_LINKS + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next")).select("node", F.least("node", "next").alias("next"))
        moves = moves.coalesce(nodes_files).checkpoint()
        if roots is None:
            roots, roots_files = moves.withColumnRenamed("next", "root"), nodes_files
        else:
            moved = roots.join(moves.withColumnRenamed("node", "root"), "root", "left")
            roots = moved.select("node", F.coalesce("next", "root").alias("root")).coalesce(roots_files).checkpoint()
        to_a, to_b = moves.toDF("a", "next_a"), moves.toDF("b", "next_b")
        links = links.join(to_a, "a").join(to_b, "b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))
        links = links.where("a != b").distinct().coalesce(links_files).checkpoint()
    return roots if roots is not None else links.toDF("node", "root")
