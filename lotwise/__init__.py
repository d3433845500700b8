"""lotwise: used-vehicle listing analytics on Apache Spark.

The library cleans scraped vehicle adverts, summarises them (frequencies,
grouped aggregates, price trends), recommends vehicle models for a buyer's
price band, merges the advert change feed, scores marketing contacts and keeps
all of this current from a stream.  Every operator is a lazy DataFrame to
DataFrame function; the jobs in :mod:`lotwise.plans` and
:mod:`lotwise.streaming` read the tables from a folder and compose them.
"""

from lotwise.session import __version__, build_session, output_root

__all__ = ["__version__", "build_session", "output_root"]
