"""Spark operators that preprocess text corpora for language model training.

``exact_dedup``      exact document deduplication using salted aggregation on the full text
``substring_dedup``  long duplicate substring detection using de Bruijn graph compaction
``line_dedup``       exact and fuzzy line deduplication using a join on deletion variants
``near_dedup``       near-duplicate document detection using HyperMinHash sketches
``decontamination``  benchmark matching within an edit distance using the CGK embedding
``language_id``      language identification using cross-parsing with suffix automata
``secret_scan``      credential detection using patterns and character Markov models
``html_extraction``  main content extraction using per-host wrapper induction
``bpe``              byte-level BPE encoding and decoding
``token_counts``     WordPiece token counts using a longest-match automaton
``merge_replay``     byte-level BPE that replays the merges in a rank file over a corpus
``lexical_search``   top-ranked document retrieval using an Aho-Corasick scan
``prefix_trie``      shared conversation prefix detection using adaptive radix trees

The rest of ``playtally`` does not depend on this package.
"""
