WITH judged AS (
    SELECT *, row_number() OVER so_far AS step,
           isfinite(val_loss) AND val_loss < coalesce(min(val_loss) FILTER (isfinite(val_loss)) OVER (
               so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE) AS improves
    FROM (SELECT DISTINCT run, epoch, val_loss FROM training_history)
    WINDOW so_far AS (PARTITION BY run ORDER BY epoch)
), tracked AS (
    SELECT run, epoch, min(val_loss) FILTER (improves) OVER so_far AS best_loss,
           max(epoch) FILTER (improves) OVER so_far AS best_epoch,
           (step - coalesce(max(step) FILTER (improves) OVER so_far, 0))::INT AS stale_epochs
    FROM judged
    WINDOW so_far AS (PARTITION BY run ORDER BY epoch)
), stops AS (
    SELECT run, min(epoch) FILTER (stale_epochs >= if(starts_with(run, 'daily'), 8, 10)) AS stop_epoch,
           coalesce(stop_epoch, max(epoch)) AS final_epoch
    FROM tracked GROUP BY run
)
SELECT t.*, stop_epoch, kept.best_epoch AS kept_epoch
FROM tracked AS t JOIN stops USING (run) JOIN tracked AS kept ON kept.run = t.run AND kept.epoch = final_epoch
