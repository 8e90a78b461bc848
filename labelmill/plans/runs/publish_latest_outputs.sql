SELECT dataset_id, run_id, image_id, label_name, confidence
FROM successful_runs JOIN stored_rows USING (run_id)
WHERE is_latest
