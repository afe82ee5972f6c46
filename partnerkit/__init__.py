"""partnerkit: Spark jobs that build, maintain and query a catalog of exchange partners.

A university keeps one catalog row per (partner, study field). Faculties submit
batches of contract rows; each batch is consolidated per partner, enriched from an
institution registry, a study-field classification, the faculty's department list
and a gazetteer, and upserted into the catalog. Erase lists delete partners, and a
browse layer turns the catalog into facet choices, a filtered table and map markers.

Everything is expressed with the DataFrame API so that Catalyst plans the joins,
aggregates and shuffles; transforms are lazy and only the job entry points write.
"""

__version__ = "0.1.0"
