"""Writers: labelled text, CSV tables, topics, key-value hashes, search
documents and JDBC upserts.  Each pairs a pure payload transform (a
DataFrame of what is sent) with a thin per-partition writer that takes the
client from the caller."""
