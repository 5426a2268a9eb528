"""Read and write web archives in the WARC 1.1 format."""
