"""ticketlens: customer segmentation of restaurant tickets on Apache Spark.

The package turns till line items into one feature row per ticket header,
clusters those rows with k-means or Gaussian mixtures, profiles the
segments, maps each store to its most common segment and fits a
two-component mixture to kitchen wait times.  Every step is a DataFrame
job: only vocabularies, model parameters and aggregate sums reach the
Spark driver.

Layout:

* ``sources``   - table scans with declared schemas, CSV sinks, the shared
  order-data transactions view.
* ``functions`` - Column expressions: name normalisation, normal
  densities, log-sum-exp, squared distances.
* ``operators`` - DataFrame to DataFrame building blocks: cleaning,
  vocabularies, features, k-means, EM, Gaussian mixtures, profiles,
  splits, approximate summaries.
* ``plans``     - the named jobs, each a function of (spark, table folder).
* ``streaming`` - Structured Streaming versions of the feature table and
  the scoring jobs.
"""

__version__ = "0.1.0"
