-- uses: reported_labels
SELECT * FROM reported_labels
