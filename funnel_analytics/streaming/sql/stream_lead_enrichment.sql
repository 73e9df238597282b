-- uses: lead_enrichment
SELECT * FROM lead_enrichment
