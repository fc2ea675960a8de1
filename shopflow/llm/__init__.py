"""Preparing text, pages and embeddings for language-model training.

Each module holds one operator over DataFrames, independent of the others:

* ``near_text``       -- near-duplicate documents by MinHash;
* ``packing``         -- best-fit packing of token sequences;
* ``pseudonyms``      -- personal data replaced by format-preserving pseudonyms;
* ``decontamination`` -- benchmark passages found in (and removed from) documents;
* ``near_vectors``    -- near-duplicate embeddings by sorted projections;
* ``page_text``       -- the main text of web pages;
* ``token_files``     -- token ids written in a compact block format and read back;
* ``language``        -- language identification;
* ``toxicity``        -- expected severity of toxic text;
* ``repeated_text``   -- long passages that occur more than once;
* ``clustering``      -- clusters of embeddings, in exact integer arithmetic;
* ``nearest_vectors`` -- approximate nearest neighbours of embeddings;
* ``periodic_runs``   -- stretches of text that repeat themselves, cut to their first period.

``queries`` applies them to the tables of a data folder. Intermediate tables go to the
folder that ``spark.checkpoint.dir`` names, so lost executors cost only a retry.
"""
