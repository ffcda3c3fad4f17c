-- uses: typed_results
SELECT resultid, number, position, milliseconds, fastestlap, rank FROM typed_results
