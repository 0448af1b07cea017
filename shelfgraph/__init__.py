"""shelfgraph: turn RDF triple dumps into searchable book catalogs on Spark.

Every operator is a DataFrame transformation built from Spark's own functions.
The package is organised as:

* ``sources``   -- readers and writers: dump lines, feeds, catalogs, entity store, index
* ``functions`` -- column expressions: IRI compaction, literal decoding, words, scoring
* ``operators`` -- DataFrame -> DataFrame steps: triples, entities, catalog, lookups,
  index build and search
* ``plans``     -- whole jobs over a folder of standard tables, with their outputs
* ``streaming`` -- Structured Streaming versions of the ingest, catalog, index and
  request-answering jobs
"""

__version__ = "0.1.0"
