"""DuckDB reference SQL for the training metrics jobs."""

EPOCH_LOSSES = """
WITH latest AS (
    SELECT * REPLACE (loss::DOUBLE AS loss), coalesce(isfinite(loss), false) AS finite FROM loss_log
    QUALIFY row_number() OVER (PARTITION BY training_id, epoch_no, phase, batch_no ORDER BY entry_id DESC) = 1),
phases AS (
    SELECT training_id, epoch_no, phase, count(*) AS n, if(bool_and(finite), avg(loss), NULL) AS mean,
           if(bool_and(finite), sum(loss * batch_size) / sum(batch_size), NULL) AS sample_mean
    FROM latest GROUP BY ALL)
SELECT training_id, epoch_no,
       coalesce(max(n) FILTER (phase = 'train'), 0) AS train_batches,
       coalesce(max(n) FILTER (phase = 'val'), 0) AS val_batches,
       max(mean) FILTER (phase = 'train') AS train_loss,
       max(mean) FILTER (phase = 'val') AS val_loss,
       max(sample_mean) FILTER (phase = 'val') AS val_sample_loss
FROM phases GROUP BY ALL"""

BEST_EPOCHS = f"""
SELECT training_id, count(*) AS n_epochs,
       first(epoch_no ORDER BY val_loss, epoch_no) FILTER (val_loss IS NOT NULL) AS best_epoch,
       min(val_loss) AS best_loss
FROM ({EPOCH_LOSSES}) GROUP BY training_id"""
